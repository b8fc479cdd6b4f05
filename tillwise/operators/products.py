"""Product-level aggregates derived from sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from tillwise.operators.dealing import apply_per_key


def product_features(clean_df: DataFrame) -> DataFrame:
    """Return the distinct invoice count and mean quantity per line for each stock code."""
    return (
        clean_df.filter(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            count_distinct("invoice_no").alias("purchase_frequency"),
            (F.sum("quantity") / count("*")).alias("avg_order_quantity"),
        )
    )


def compute_product_repurchase_rates(clean_df: DataFrame) -> DataFrame:
    """Return each stock code's buyer count and the fraction of buyers who purchased it on more than one invoice."""
    key_cols = ["stock_code", "customer_id"]
    is_repeat_buyer = (count_distinct("invoice_no") > 1).alias("came_back")
    purchases_df = clean_df.filter(col("stock_code").isNotNull()).select(
        *key_cols, "invoice_no"
    )
    buyers_df = apply_per_key(
        purchases_df,
        key_cols,
        lambda lines: lines.groupBy(*key_cols).agg(is_repeat_buyer),
    )
    return (
        buyers_df.groupBy("stock_code")
        .agg(
            count("*").alias("n_buyers"), count_if("came_back").alias("n_repeat_buyers")
        )
        .withColumn("repurchase_rate", col("n_repeat_buyers") / col("n_buyers"))
    )


def find_description_conflicts(clean_df: DataFrame) -> DataFrame:
    """Return stock codes with multiple descriptions, along with the most frequent one and its share of the lines."""
    counts_df = (
        clean_df.filter(col("stock_code").isNotNull() & col("description").isNotNull())
        .groupBy("stock_code", "description")
        .count()
    )
    sort_key = struct((-col("count")).alias("negated_count"), "description")
    return (
        counts_df.groupBy("stock_code")
        .agg(
            count("*").alias("n_descriptions"),
            F.sum("count").alias("n_lines"),
            F.min(sort_key).alias("main"),
        )
        .filter(col("n_descriptions") > 1)
        .select(
            "stock_code",
            "n_descriptions",
            "n_lines",
            col("main.description").alias("main_description"),
            (-col("main.negated_count") / col("n_lines")).alias("main_share"),
        )
    )
