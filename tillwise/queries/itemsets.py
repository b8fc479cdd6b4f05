"""Basket and frequent itemset queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillwise.functions.itemsets import format_itemset
from tillwise.operators import baskets, itemsets
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import history, mine_history_itemsets

# In a small market, 1% support can be a single basket, which would make all of its subsets frequent.
MIN_BASKETS_PER_COUNTRY = 5


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's distinct item descriptions as a sorted, delimited string."""
    baskets_df = baskets.basket_items(
        history(spark, data_dir), then=baskets.basket_arrays
    )
    return baskets_df.select(
        "invoice_no",
        size("items").alias("n_items"),
        format_itemset("items").alias("basket"),
    )


INVOICE_BASKETS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.baskets("basket_items", "clean")}
SELECT invoice_no, count(*)::INT AS n_items, string_agg(item, ' | ' ORDER BY item) AS basket
FROM basket_items GROUP BY invoice_no
"""


def basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse invoice-by-item incidence matrix over an indexed item vocabulary."""
    incidence_df = baskets.incidence_matrix(
        baskets.basket_items(history(spark, data_dir))
    )
    return incidence_df.withColumnRenamed("item", "description")


BASKET_INCIDENCE_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.baskets("basket_items", "clean")}
SELECT invoice_no, dense_rank() OVER (ORDER BY item) - 1 AS item_index, item AS description FROM basket_items
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of any size with at least 1% support."""
    return _format_itemsets(mine_history_itemsets(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"WITH RECURSIVE {sql.ITEMSETS_CTE} SELECT itemset, n_items, freq, support FROM itemsets"


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with their support. Counts are exact, since that costs only one small shuffle."""
    itemsets_df = _format_itemsets(mine_history_itemsets(spark, data_dir))
    return itemsets_df.select(
        "itemset", "n_items", col("support").alias("approx_support")
    )


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets that have no frequent superset."""
    return _format_itemsets(
        itemsets.filter_maximal_itemsets(mine_history_itemsets(spark, data_dir))
    )


MAXIMAL_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.ITEMSETS_CTE}
SELECT itemset, n_items, freq, support FROM itemsets small
WHERE NOT EXISTS (SELECT 1 FROM itemsets big WHERE big.n_items > small.n_items AND list_has_all(big.items, small.items))
"""


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets that have no superset with the same support."""
    return _format_itemsets(
        itemsets.filter_closed_itemsets(mine_history_itemsets(spark, data_dir))
    )


CLOSED_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.ITEMSETS_CTE}
SELECT itemset, n_items, freq, support FROM itemsets small
WHERE NOT EXISTS (
    SELECT 1 FROM itemsets big
    WHERE big.freq = small.freq AND big.n_items > small.n_items AND list_has_all(big.items, small.items))
"""


def top_itemsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 itemsets by support, with labels truncated for a heatmap."""
    return itemsets.top_itemsets(mine_history_itemsets(spark, data_dir))


TOP_ITEMSETS_REPORT_SQL = f"""
WITH RECURSIVE {sql.ITEMSETS_CTE}
SELECT row_number() OVER (ORDER BY freq DESC, n_items, {sql.join_sorted("items", ", ")})::INT AS position,
    left({sql.join_sorted("items", ", ")}, 20) || '...' AS short_label, support
FROM itemsets QUALIFY position <= 10
"""


def country_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets for all countries in one run, with support relative to each country's basket count."""
    lines_df = baskets.select_basket_lines(history(spark, data_dir), keep=["country"])
    itemsets_df = itemsets.frequent_itemsets(
        lines_df, by=["country"], min_count=MIN_BASKETS_PER_COUNTRY
    )
    return itemsets_df.select(
        "country", format_itemset("items").alias("itemset"), "freq", itemsets.support()
    )


COUNTRY_ITEMSETS_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.baskets("basket_items", "clean", group="country")},
{sql.itemsets("itemsets", "basket_items", min_count=5)}
SELECT grp AS country, itemset, freq, support FROM itemsets
"""


def monthly_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly support of each frequent itemset to show seasonality."""
    monthly_df = itemsets.compute_monthly_support(
        baskets.select_basket_lines(history(spark, data_dir), keep=["invoice_ts"])
    )
    return monthly_df.select(
        format_itemset("items").alias("itemset"), "month", "freq", itemsets.support()
    )


MONTHLY_ITEMSET_SUPPORT_SQL = f"""
WITH RECURSIVE {sql.ITEMSETS_CTE}, dated AS (
    SELECT invoice_no, date_trunc('month', min(invoice_ts))::DATE AS month FROM clean
    WHERE invoice_no IS NOT NULL AND description IS NOT NULL GROUP BY invoice_no
), months AS (SELECT month, count(*) AS size FROM dated GROUP BY month
), found AS (SELECT items, month, count(*) AS n FROM itemsets_held JOIN dated USING (invoice_no) GROUP BY ALL)
SELECT itemset, month, coalesce(n, 0) AS freq, coalesce(n, 0) / size AS support
FROM (SELECT * FROM itemsets, months) LEFT JOIN found USING (items, month)
"""


def _format_itemsets(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.select(
        format_itemset("items").alias("itemset"),
        size("items").alias("n_items"),
        "freq",
        itemsets.support(),
    )
