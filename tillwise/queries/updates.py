"""Incremental batch updates that apply the point-of-sale (POS) feed to tables built from historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from tillwise.functions.itemsets import format_itemset
from tillwise.functions.times import timestamp_ntz_literal
from tillwise.operators.baskets import select_basket_lines
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.customers import FEATURE_COLUMNS
from tillwise.plans import clean_table
from tillwise.plans.customer_store import CustomerStore
from tillwise.plans.itemset_refresh import ItemsetStore
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import history
from tillwise.scratch import new_scratch_path, materialize_as_parquet
from tillwise.sources.tables import read_table


def clean_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table's monthly control totals after merging the feed twice to exercise idempotency."""
    table_path = new_scratch_path(spark, "monthly-lines")
    feed = read_table(spark, data_dir, "invoice_feed")
    clean_table.save_by_month(history(spark, data_dir), table_path)
    clean_table.merge_feed(feed, table_path)
    clean_table.merge_feed(feed, table_path)
    return clean_table.compute_monthly_control_totals(
        clean_table.read_by_month(spark, table_path)
    )


CLEAN_TABLE_MERGE_SQL = f"""
WITH {sql.ALL_LINES_CTE}
SELECT date_trunc('month', invoice_ts)::DATE AS month, count(*) AS n_lines, count(*) FILTER (from_feed) AS n_added,
    count(DISTINCT invoice_no) AS n_invoices, sum(total_amount)::DOUBLE AS amount
FROM all_lines GROUP BY month
"""


def customer_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer features after upserting the feed in two batches, split at the median send time."""
    store = CustomerStore(spark, new_scratch_path(spark, "customers"))
    store.load_history(history(spark, data_dir))
    feed = read_table(spark, data_dir, "invoice_feed")
    is_first_half = col("sent_at") <= timestamp_ntz_literal(
        feed.agg(percentile_approx("sent_at", 0.5)).first()[0]
    )
    store.upsert(feed.filter(is_first_half))
    store.upsert(feed.filter(~is_first_half))
    return store.features().select("customer_id", *FEATURE_COLUMNS, "source")


CUSTOMER_FEATURES_UPSERT_SQL = f"""
WITH {sql.ALL_LINES_CTE}, {sql.customers("customers", "all_lines")}
SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM feed) THEN 'history'
         WHEN customer_id NOT IN (SELECT customer_id FROM clean) THEN 'feed' ELSE 'both' END AS source
FROM customers
"""


def itemset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets kept, added or dropped by applying the feed, with exact counts before and after."""
    store = ItemsetStore(spark, new_scratch_path(spark, "itemsets"))
    old_lines = materialize_as_parquet(select_basket_lines(history(spark, data_dir)))
    new_lines = select_basket_lines(
        clean_lines(read_table(spark, data_dir, "invoice_feed"))
    )
    changes = store.refresh(store.build(old_lines), old_lines, new_lines)
    return changes.select(
        format_itemset("items").alias("itemset"), "status", "old_freq", "new_freq"
    )


ITEMSET_REFRESH_SQL = f"""
WITH RECURSIVE {sql.ALL_LINES_CTE}, {sql.baskets("old_items", "clean")}, {sql.baskets("new_items", "all_lines")},
{sql.itemsets("old_sets", "old_items")}, {sql.itemsets("new_sets", "new_items")}
SELECT {sql.join_sorted("items")} AS itemset,
    CASE WHEN o.freq IS NULL THEN 'added' WHEN n.freq IS NULL THEN 'dropped' ELSE 'kept' END AS status,
    {sql.count_baskets_containing("old_items", "items")} AS old_freq, {sql.count_baskets_containing("new_items", "items")} AS new_freq
FROM old_sets o FULL JOIN new_sets n USING (items)
"""
