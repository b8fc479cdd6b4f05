"""Describe and compare segments. Inputs are customer tables with ``cluster_id`` and ``segment``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    var_pop,
    when,
)

from tillwise.functions.geometry import squared_distance
from tillwise.functions.numbers import ratio_or_zero, round_metric
from tillwise.operators.baskets import select_basket_lines
from tillwise.operators.customers import RFM_COLUMNS
from tillwise.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.rules import MIN_CONFIDENCE, generate_association_rules
from tillwise.operators.scaling import RFM_Z_COLUMNS
from tillwise.scratch import materialize_as_parquet, small_rows

SEGMENT_KEY = ("cluster_id", "segment")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean recency, frequency and spend, rounded to 1, 1 and 2 decimal places."""
    return segments.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("n_customers"),
        _rounded_mean(col("recency"), 1).alias("avg_recency"),
        _rounded_mean(col("frequency"), 1).alias("avg_frequency"),
        _rounded_mean(_spend_as_decimal(segments), 2).alias("avg_monetary"),
    )


def compute_segment_repurchase_stats(labelled: DataFrame) -> DataFrame:
    """Return each segment's size, repurchase rate, mean frequency and mean spend, rounded to 2 decimal places."""
    return labelled.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("n_customers"),
        _rounded_mean(col("label"), 2).alias("repurchase_rate"),
        _rounded_mean(col("frequency"), 2).alias("avg_frequency"),
        _rounded_mean(_spend_as_decimal(labelled), 2).alias("avg_monetary"),
    )


def segment_centroids(scaled: DataFrame) -> DataFrame:
    """Return each segment's mean z-scores, using the schema of a centres table."""
    return scaled.groupBy(*SEGMENT_KEY).agg(
        *(avg(name).alias(name) for name in RFM_Z_COLUMNS)
    )


def build_segment_radar(scaled: DataFrame) -> DataFrame:
    """Unpivot the centroids to long format, with one ``mean_z`` per segment and ``feature``."""
    centroids = segment_centroids(scaled).withColumnsRenamed(
        dict(zip(RFM_Z_COLUMNS, RFM_COLUMNS))
    )
    return centroids.unpivot(list(SEGMENT_KEY), list(RFM_COLUMNS), "feature", "mean_z")


def compute_segment_silhouette(scaled: DataFrame) -> DataFrame:
    """Compute each segment's mean silhouette score using squared Euclidean distance.

    A point's mean squared distance to a cluster is its squared distance to the centroid plus the cluster's variance,
    so two passes give the exact score without computing pairwise distances.
    """
    cluster_stats = scaled.groupBy("cluster_id").agg(
        count("*").alias("size"),
        array(*map(avg, RFM_Z_COLUMNS)).alias("mean"),
        sum(map(var_pop, RFM_Z_COLUMNS)).alias("variance"),
    )
    null_double = lit(None).cast("double")
    intra_distances = [null_double]
    inter_distances = [null_double]
    for cluster in small_rows(cluster_stats, "segments"):
        mean_distance = squared_distance(RFM_Z_COLUMNS, cluster.mean) + cluster.variance
        is_member = col("cluster_id") == cluster.cluster_id
        inter_distances.append(when(~is_member, mean_distance))
        if cluster.size > 1:
            intra_distances.append(
                when(is_member, mean_distance * (cluster.size / (cluster.size - 1)))
            )
    intra_distance = coalesce(*intra_distances)
    min_inter_distance = array_min(array(*inter_distances))
    silhouette = ratio_or_zero(
        min_inter_distance - intra_distance,
        greatest(intra_distance, min_inter_distance),
    )
    return scaled.groupBy("cluster_id").agg(
        count("*").alias("n_customers"), avg(silhouette).alias("mean_silhouette")
    )


def compute_segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count cluster transitions for customers in both tables, with each transition's share of its source cluster."""
    transitions = before.select(
        "customer_id", col("cluster_id").alias("from_cluster")
    ).join(
        after.select("customer_id", col("cluster_id").alias("to_cluster")).hint(
            "merge"
        ),
        "customer_id",
    )
    counts = transitions.groupBy("from_cluster", "to_cluster").agg(
        count("*").alias("n_customers")
    )
    from_cluster_total = F.sum("n_customers").over(Window.partitionBy("from_cluster"))
    return counts.withColumn("share", col("n_customers") / from_cluster_total)


def get_segment_top_products(
    clean_lines: DataFrame, segments: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return each segment's top ``k`` stock codes by spend, with their brand and number of buyers."""
    by_customer_product = clean_lines.filter(col("stock_code").isNotNull()).groupBy(
        "customer_id", "stock_code"
    )
    totals = (
        _with_cluster_id(
            by_customer_product.agg(F.sum("total_amount").alias("amount")), segments
        )
        .groupBy("cluster_id", "stock_code")
        .agg(F.sum("amount").alias("amount"), count("*").alias("n_buyers"))
    )
    top_products = top_k_per_group(
        totals, k, [desc("amount"), "stock_code"], ["cluster_id"]
    )
    return top_products.join(
        catalog.select("stock_code", "brand"), "stock_code", "left"
    ).select(
        "cluster_id",
        "position",
        "stock_code",
        "brand",
        col("amount").cast("double"),
        "n_buyers",
    )


def segment_pair_rules(
    clean_lines: DataFrame,
    segments: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules between pairs of items within each segment's baskets."""
    lines = materialize_as_parquet(
        _with_cluster_id(
            select_basket_lines(clean_lines, keep=["customer_id"]), segments
        ).drop("customer_id")
    )
    itemsets = frequent_itemsets(lines, min_support, by=["cluster_id"], max_size=2)
    return generate_association_rules(itemsets, min_confidence, by=["cluster_id"])


def _with_cluster_id(lines: DataFrame, segments: DataFrame) -> DataFrame:
    return lookup(lines, segments.select("customer_id", "cluster_id"), ["customer_id"])


def _rounded_mean(exact_value: Column, decimals: int) -> Column:
    return round_metric(F.sum(exact_value).cast("double") / count("*"), decimals)


def _spend_as_decimal(customers: DataFrame) -> Column:
    """Return spend as a decimal. Saved feature tables have only the double ``monetary`` column, so cast that."""
    return (
        col("spend")
        if "spend" in customers.columns
        else col("monetary").cast("decimal(38,4)")
    )
