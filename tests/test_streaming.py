"""Test streaming jobs with out-of-order input, a restart after each micro-batch and one lost checkpoint commit.

Each input file after the first is backdated by a further 30 days, simulating uploads that keep their original mtime.
"""

import os
import random
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    clean,
    connect_duckdb,
    make_line,
    rows,
    read_table_rows,
    write_data_dir,
)
from tillwise import schemas
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.customers import RFM_COLUMNS
from tillwise.operators.scaling import RFM_Z_COLUMNS
from tillwise.queries import features, streams, updates
from tillwise.sources.tables import create_literal_df, read_table, stream_feed
from tillwise.streaming.baskets import BasketSuggestionsJob, PairRulesJob
from tillwise.streaming.customers import (
    CustomerSegmentsJob,
    SegmentRefitJob,
    WinbackAlertsJob,
)
from tillwise.streaming.lines import CleanFeedJob
from tillwise.streaming.sales import DaypartSalesJob, ProductFeaturesJob


class StreamHarness:
    """Writes messages as Parquet files to a source directory and runs a streaming job after each file."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.job_folder = base_dir / "job"
        self.inbox.mkdir()

    def send(self, job, messages):
        table = create_literal_df(self.spark, messages, schemas.INVOICE_FEED).toArrow()
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(table, self.inbox / f"{file_index}.parquet")
        os.utime(
            self.inbox / f"{file_index}.parquet",
            (time.time() - file_index * 30 * 86_400,) * 2,
        )
        return job.catch_up(stream_feed(self.spark, str(self.inbox)))

    def send_in_parts(self, job, messages):
        shuffled = random.Random(1).sample(messages, len(messages))
        self.send(job, shuffled[::2])
        self.send(job, shuffled[1::4] + shuffled[:50])
        delete_checkpoint_commit(self.job_folder, 1)
        return self.send(job, shuffled[3::4] + shuffled[:50])


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's commit files to simulate a crash between writing its output and committing it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink()


@pytest.fixture
def till(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def messages(medium_data):
    return read_table_rows(medium_data, "invoice_feed")


@pytest.fixture(scope="module")
def history(spark, medium_data):
    return clean_lines(read_table(spark, medium_data, "invoice_lines"))


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (CleanFeedJob, streams.STREAM_CLEAN_LINES_SQL),
        (ProductFeaturesJob, streams.STREAM_PRODUCT_FEATURES_SQL),
        (PairRulesJob, streams.STREAM_PAIR_RULES_SQL),
    ],
    ids=["clean lines", "product features", "pair rules"],
)
def test_streaming_job_matches_batch_result(
    spark, till, messages, medium_data, job_class, sql
):
    assert_matches_sql(
        till.send_in_parts(job_class(spark, str(till.job_folder)), messages),
        sql,
        medium_data,
    )


def test_daypart_sales_quarantines_late_lines(spark, till, messages, medium_data):
    job = DaypartSalesJob(spark, str(till.job_folder))
    totals_df = till.send_in_parts(job, messages)
    assert_matches_sql(totals_df, streams.STREAM_DAYPART_SALES_SQL, medium_data)
    assert (
        job.late_lines.read().count()
        == sum(row.n_late for row in totals_df.collect())
        > 0
    )


def test_customer_segments(spark, till, messages, history, medium_data):
    job = CustomerSegmentsJob(
        spark, str(till.job_folder), read_table(spark, medium_data, "segment_centres")
    )
    job.prepare(history)
    assert_matches_sql(
        till.send_in_parts(job, messages),
        streams.STREAM_CUSTOMER_SEGMENTS_SQL,
        medium_data,
    )


def test_winback_alerts(spark, till, messages, history, medium_data):
    job = WinbackAlertsJob(spark, str(till.job_folder))
    job.prepare(history)
    assert_matches_sql(
        till.send_in_parts(job, messages),
        streams.STREAM_WINBACK_ALERTS_SQL,
        medium_data,
    )


def test_refitted_centres_match_current_cluster_means(
    spark, till, messages, history, medium_data
):
    job = SegmentRefitJob(spark, str(till.job_folder))
    job.prepare(history)
    result_df = till.send_in_parts(job, messages)
    current_rfm_sql = f"SELECT customer_id, recency, frequency, monetary FROM ({updates.CUSTOMER_FEATURES_UPSERT_SQL})"
    assert_matches_sql(
        result_df.select("customer_id", *RFM_COLUMNS), current_rfm_sql, medium_data
    )

    with connect_duckdb(medium_data) as connection:
        history_rfm = connection.sql(features.CUSTOMER_RFM_SQL).df()[list(RFM_COLUMNS)]
    scaled_means = (
        result_df.toPandas().groupby("cluster_id")[list(RFM_COLUMNS)].mean()
        - history_rfm.mean()
    ) / history_rfm.std(ddof=0)
    first_centres, last_centres = (
        rows(job.centres.read(before).select("cluster_id", *RFM_Z_COLUMNS))
        for before in (1, None)
    )
    assert np.array(last_centres)[:, 1:] == pytest.approx(
        scaled_means.to_numpy(), abs=0.01
    )
    assert first_centres != last_centres


def test_basket_suggestion_is_updated_then_retracted(spark, till, messages):
    baskets = ["ab", "ab", "abc", "a"]
    job = BasketSuggestionsJob(spark, str(till.job_folder))
    job.prepare(
        clean(
            spark,
            [
                make_line(str(n), description=item)
                for n, basket in enumerate(baskets)
                for item in basket
            ],
        )
    )

    def add_item(item):
        return rows(
            till.send(
                job, [(ord(item), messages[0][1], *make_line("live", description=item))]
            )
        )

    assert add_item("a") == [("live", "b", 3 / 4)]
    assert add_item("b") == [("live", "c", 1 / 3)]
    delete_checkpoint_commit(till.job_folder, 1)
    assert add_item("c") == []


def test_pair_rules_stay_exact_as_items_cross_min_support(
    spark, till, messages, small_data, tmp_path
):
    basket_batches = [
        {"1": "ab", "2": "ab", "3": "ac", "4": "bd"},
        {"3": "d", **{f"x{n}": "cd" for n in range(20)}},
        {"4": "a", **{f"y{n}": "ab" for n in range(20)}},
    ]
    job, sent_messages = PairRulesJob(spark, str(till.job_folder), min_support=0.4), []
    for baskets, n_rules in zip(basket_batches, (2, 2, 4)):
        lines = [
            make_line(invoice, description=item)
            for invoice, basket in baskets.items()
            for item in basket
        ]
        batch = [
            (len(sent_messages) + n, messages[0][1], *fields)
            for n, fields in enumerate(lines)
        ]
        sent_messages += batch
        data_dir = write_data_dir(
            spark, tmp_path, small_data, invoice_feed=sent_messages
        )
        expected_sql = (
            f"SELECT * FROM ({streams.STREAM_PAIR_RULES_SQL}) WHERE support >= 0.4"
        )
        rules_df = till.send(job, batch)
        assert rules_df.count() == n_rules
        assert_matches_sql(rules_df, expected_sql, data_dir)


def test_pair_rules_stay_exact_after_basket_log_compaction(
    spark, till, messages, medium_data
):
    job = PairRulesJob(spark, str(till.job_folder))
    for batch_id in range(5):
        rules_df = till.send(job, messages[batch_id::5])
    assert job.log.live_parts() == [(0, 3), (4, 4)]
    assert_matches_sql(rules_df, streams.STREAM_PAIR_RULES_SQL, medium_data)
