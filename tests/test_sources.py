import csv
import io
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from tests.support import rows
from tillwise.sources import batch_table, stages
from tillwise.sources.batch_table import BatchTable
from tillwise.sources.buckets import build_key_range_filter
from tillwise.sources.storage import MissingInputError
from tillwise.sources.tables import create_literal_df, read_table


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_read_table_does_not_modify_session_config(spark, small_data):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, small_data, "invoice_lines")
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "touched", [[], [5, 499_990, 499_999], list(range(3, 500_000, 9973))]
)
def test_key_range_filter_prunes_sorted_table_scan(spark, tmp_path, touched):
    table = BatchTable(spark, str(tmp_path), "id bigint", sorted_by="id")
    table.append(0, spark.range(500_000).repartition(1))
    batch_df = create_literal_df(spark, [(None,), *zip(touched)], "id bigint")
    filtered_df = table.read(where=build_key_range_filter(batch_df, "id"))
    assert set(touched) <= {row.id for row in filtered_df.collect()}
    if len(touched) == 3:
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 50_000


def test_write_stage_round_trips_values_and_is_idempotent(spark, tmp_path):
    schema = "first string, id bigint, moment timestamp_ntz, amount decimal(29,4), share double, last string"
    texts = [
        None,
        "NA",
        "null",
        "first",
        "😀漢",
        "x" * 30_000,
        *generate_all_strings('a", \\\t\n\r#\ufeff\x00', 3),
    ]
    timestamp = datetime(2024, 3, 31, 1, 30)
    records = [
        (text, 2**40 + n, timestamp, Decimal(n) / 10_000, n / 7, text)
        for n, text in enumerate(texts)
    ]
    stage_dir = str(tmp_path / "stage")
    for _ in range(2):
        stages.write_stage(create_literal_df(spark, records, schema), stage_dir)

    expected_df = create_literal_df(
        spark,
        [(row[0] or None, *row[1:-1], row[-1] or None) for row in records],
        schema,
    )
    assert rows(stages.read_csv_stage(spark, stage_dir, schema)) == rows(expected_df)


def test_write_stage_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        stages.write_stage(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_write_spreadsheet_writes_single_file_with_one_bom(spark, tmp_path):
    schema = "id bigint, text string"
    report_df = create_literal_df(spark, [(2, 'a "fête", too'), (1, None)], schema)
    stages.write_spreadsheet(report_df.repartition(2), str(tmp_path / "report"))

    [csv_file] = (tmp_path / "report").glob("*.csv")
    assert (
        csv_file.read_text(encoding="utf-8")
        == '\ufeffid,text\n1,\n2,"a ""fête"", too"\n'
    )
    assert rows(stages.read_csv_stage(spark, str(tmp_path / "report"), schema)) == rows(
        report_df
    )


def test_batch_table_upserts_and_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_FACTOR", 2)
    monkeypatch.setattr(batch_table, "BATCHES_PER_SHELF", 3)
    table = BatchTable(spark, str(tmp_path), "id int, value int", key=["id"])
    expected = {}
    assert rows(table.read()) == []
    for batch_id in range(7):
        previous_rows = sorted(expected.items())
        expected[batch_id % 3] = batch_id
        table.append(
            batch_id, create_literal_df(spark, [(batch_id % 3, batch_id)], table.schema)
        )
        assert rows(table.read()) == sorted(expected.items())
        assert rows(table.read(before=batch_id)) == previous_rows
    assert table.live_parts() == [(0, 3), (4, 5), (6, 6)]


def test_batch_table_ignores_uncommitted_batch_and_retries_without_duplicates(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id int")
    for batch_id in (0, 1):
        table.append(batch_id, create_literal_df(spark, [(batch_id,)], table.schema))
    (tmp_path / "0" / "1-1" / "_SUCCESS").unlink()
    assert (table.last_batch(), rows(table.read())) == (0, [(0,)])

    table.append(1, create_literal_df(spark, [(1,)], table.schema))
    assert rows(table.read()) == [(0,), (1,)]
