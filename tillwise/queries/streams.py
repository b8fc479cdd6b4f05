"""Streaming queries, each run until all available input has been processed."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillwise.queries import _sql as sql
from tillwise.queries._inputs import prepare_export_files, history, read_feed_stream
from tillwise.scratch import new_scratch_path
from tillwise.sources.exports import stream_export_records
from tillwise.sources.tables import read_table
from tillwise.streaming.baskets import BasketSuggestionsJob, PairRulesJob
from tillwise.streaming.customers import (
    CustomerSegmentsJob,
    SegmentRefitJob,
    WinbackAlertsJob,
)
from tillwise.streaming.lines import CleanFeedJob, ExportFilesJob
from tillwise.streaming.sales import DaypartSalesJob, ProductFeaturesJob


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV exports as a stream, half of the files per micro-batch, and return one summary row per export."""
    input_dir = prepare_export_files(spark, data_dir)
    n_files = len(spark.read.text(input_dir, recursiveFileLookup=True).inputFiles())
    records = stream_export_records(
        spark, input_dir, files_per_batch=max(math.ceil(n_files / 2), 1)
    )
    return ExportFilesJob(spark, new_scratch_path(spark, "export-stream")).catch_up(
        records
    )


STREAM_EXPORT_FILES_SQL = f"""
WITH {sql.EXPORT_RECORDS_CTE}
SELECT file_name, count(*) AS n_records, count(*) FILTER (malformed) AS n_malformed,
    count(*) FILTER (NOT malformed AND outcome = 'kept') AS n_clean,
    coalesce(sum(total_amount) FILTER (NOT malformed AND outcome = 'kept'), 0)::DOUBLE AS amount
FROM {sql.with_cleaning_outcome("records")} GROUP BY file_name
"""


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the streaming feed, and return the output table with each message exactly once."""
    return CleanFeedJob(spark, new_scratch_path(spark, "clean-feed")).catch_up(
        read_feed_stream(spark, data_dir)
    )


STREAM_CLEAN_LINES_SQL = (
    f"WITH {sql.FEED_CTE} SELECT message_id, {sql.CLEAN_FIELDS} FROM feed"
)


def stream_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each product's purchase frequency and mean quantity from the streaming feed."""
    return ProductFeaturesJob(spark, new_scratch_path(spark, "live-products")).catch_up(
        read_feed_stream(spark, data_dir)
    )


STREAM_PRODUCT_FEATURES_SQL = f"""
WITH {sql.FEED_CTE}
SELECT stock_code, count(DISTINCT invoice_no) AS purchase_frequency, avg(quantity) AS avg_order_quantity
FROM feed WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def stream_daypart_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming sales by date and daypart, excluding lines sent more than 48 hours late."""
    return DaypartSalesJob(spark, new_scratch_path(spark, "live-sales")).catch_up(
        read_feed_stream(spark, data_dir)
    )


STREAM_DAYPART_SALES_SQL = f"""
WITH {sql.FEED_CTE}
SELECT invoice_ts::DATE AS sale_date,
    CASE WHEN hour(invoice_ts) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(invoice_ts) >= 18 THEN 'night'
         ELSE 'other' END AS daypart,
    count(*) FILTER (NOT is_late) AS n_lines, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(total_amount) FILTER (NOT is_late), 0)::DOUBLE AS amount
FROM (SELECT *, sent_at > invoice_ts + INTERVAL 48 HOUR AS is_late FROM feed) GROUP BY sale_date, daypart
"""


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current RFM metrics and segments for customers in the feed, standardized with historical statistics."""
    job = CustomerSegmentsJob(
        spark,
        new_scratch_path(spark, "live-segments"),
        read_table(spark, data_dir, "segment_centres"),
    )
    job.prepare(history(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir))


STREAM_CUSTOMER_SEGMENTS_SQL = f"""
WITH {sql.ALL_LINES_CTE}, {sql.customers("past", "clean")}, {sql.customers("customers", "all_lines")},
{sql.segments_cte("segments", "customers", scale_of="past")}
SELECT customer_id, recency, frequency, monetary, cluster_id, segment FROM segments
WHERE customer_id IN (SELECT customer_id FROM feed)
"""


def stream_segment_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all customers to three K-Means segments, refitting the centroids after every micro-batch."""
    job = SegmentRefitJob(spark, new_scratch_path(spark, "live-refit"))
    job.prepare(history(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir))


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers inactive for over 30 days at the end of the historical data who buy again in the feed."""
    job = WinbackAlertsJob(spark, new_scratch_path(spark, "winback"))
    job.prepare(history(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir))


STREAM_WINBACK_ALERTS_SQL = f"""
WITH {sql.CUSTOMERS_CTE}, {sql.FEED_CTE}
SELECT customer_id, last_purchase_ts AS last_seen_ts, min(invoice_ts) AS returned_ts,
    {sql.days_between("last_purchase_ts", "min(invoice_ts)")} AS days_away, sum(total_amount)::DOUBLE AS amount
FROM customers JOIN feed USING (customer_id)
WHERE last_purchase_ts < {sql.CUTOFF_SUBQUERY} AND invoice_ts > (SELECT max(invoice_ts) FROM clean)
GROUP BY customer_id, last_purchase_ts
"""


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute pairwise association rules over the feed's baskets as their lines arrive."""
    return PairRulesJob(spark, new_scratch_path(spark, "live-rules")).catch_up(
        read_feed_stream(spark, data_dir)
    )


STREAM_PAIR_RULES_SQL = f"""
WITH RECURSIVE {sql.FEED_CTE}, {sql.baskets("basket_items", "feed")},
{sql.itemsets("itemsets", "basket_items", may_grow="len(h.items) = 1")}, {sql.rules("rules", "itemsets")}
SELECT antecedent, consequent, freq, support, confidence, lift FROM rules
"""


def stream_basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one additional item per basket in the feed, using rules mined from the historical data."""
    job = BasketSuggestionsJob(spark, new_scratch_path(spark, "live-suggestions"))
    job.prepare(history(spark, data_dir))
    return job.catch_up(read_feed_stream(spark, data_dir))


STREAM_BASKET_SUGGESTIONS_SQL = f"""
WITH RECURSIVE {sql.RULES_CTE}, {sql.FEED_CTE}, {sql.offers("offers", "feed", "invoice_no")}
SELECT invoice_no, item AS suggestion, confidence FROM offers WHERE position = 1
"""
