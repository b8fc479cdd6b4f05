"""Customer segmentation queries, using marketing's predefined centroids or K-Means clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise import schemas
from tillwise.functions.times import timestamp_ntz_literal
from tillwise.operators import segment_reports, segments, strategies
from tillwise.operators.customers import (
    RFM_COLUMNS,
    compute_customer_rfm,
    label_cutoff,
    get_max_timestamp,
)
from tillwise.operators.rules import RULE_SIDES, format_rule_sides
from tillwise.operators.scaling import RFM_Z_COLUMNS, standardize
from tillwise.plans import publishing
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import assign_predefined_segments, history
from tillwise.scratch import new_scratch_path
from tillwise.sources import stages
from tillwise.sources.tables import read_table


def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM z-scores using the population standard deviation."""
    return standardize(compute_customer_rfm(history(spark, data_dir))).select(
        "customer_id", *RFM_Z_COLUMNS
    )


STANDARDIZED_RFM_SQL = f"WITH {sql.SEGMENTS_CTE} SELECT customer_id, recency_z, frequency_z, monetary_z FROM segments"


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unscaled RFM values and nearest predefined centroid, for a segment scatter plot."""
    return assign_predefined_segments(spark, data_dir).select(
        "customer_id", *RFM_COLUMNS, "cluster_id", "segment", "distance"
    )


ASSIGN_SEGMENTS_SQL = f"""
WITH {sql.SEGMENTS_CTE} SELECT customer_id, recency, frequency, monetary, cluster_id, segment, distance FROM segments
"""


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's customer count and mean RFM values."""
    return segment_reports.segment_profiles(assign_predefined_segments(spark, data_dir))


SEGMENT_PROFILES_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT cluster_id, segment, count(*) AS n_customers, {sql.round_half_even("sum(recency) / count(*)", 1)} AS avg_recency,
    {sql.round_half_even("sum(frequency) / count(*)", 1)} AS avg_frequency,
    {sql.round_half_even("sum(spend)::DOUBLE / count(*)", 2)} AS avg_monetary
FROM segments GROUP BY cluster_id, segment
"""


def segment_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean RFM z-scores in long format, for a radar chart."""
    return segment_reports.build_segment_radar(
        assign_predefined_segments(spark, data_dir)
    )


SEGMENT_RADAR_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT cluster_id, segment, unnest(['recency', 'frequency', 'monetary']) AS feature,
    unnest([avg(recency_z), avg(frequency_z), avg(monetary_z)]) AS mean_z
FROM segments GROUP BY cluster_id, segment
"""


def segment_repurchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's repurchase rate, mean frequency and mean spend."""
    return segment_reports.compute_segment_repurchase_stats(
        assign_predefined_segments(spark, data_dir)
    )


SEGMENT_REPURCHASE_STATS_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT cluster_id, segment, count(*) AS n_customers, {sql.round_half_even("sum(label) / count(*)", 2)} AS repurchase_rate,
    {sql.round_half_even("sum(frequency) / count(*)", 2)} AS avg_frequency,
    {sql.round_half_even("sum(spend)::DOUBLE / count(*)", 2)} AS avg_monetary
FROM segments GROUP BY cluster_id, segment
"""


def strategy_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each segment's repurchase rate and strategy to a single spreadsheet-compatible CSV and read it back."""
    output_dir = new_scratch_path(spark, "strategies")
    rules_df = read_table(spark, data_dir, "strategy_rules")
    stages.write_spreadsheet(
        strategies.segment_strategies(
            assign_predefined_segments(spark, data_dir), rules_df
        ),
        output_dir,
    )
    return stages.read_csv_stage(spark, output_dir, schemas.SEGMENT_STRATEGIES)


STRATEGY_FILE_EXPORT_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT cluster_id, segment, {sql.round_half_even("sum(label) / count(*)", 2)} AS repurchase_rate, {sql.STRATEGY_SUBQUERY} AS strategy
FROM segments GROUP BY cluster_id, segment
"""


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one audience list per segment, with each customer's campaign strategy, and read the lists back."""
    output_dir = new_scratch_path(spark, "audiences")
    raw_lines_df, rules_df = (
        read_table(spark, data_dir, name)
        for name in ("invoice_lines", "strategy_rules")
    )
    publishing.write_audiences(
        strategies.build_campaign_audiences(
            raw_lines_df, assign_predefined_segments(spark, data_dir), rules_df
        ),
        output_dir,
    )
    return publishing.read_audiences(spark, output_dir)


CAMPAIGN_AUDIENCES_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT *, {sql.STRATEGY_SUBQUERY} AS strategy
FROM (
    SELECT customer_id, cluster_id, coalesce(segment, 'unsegmented') AS segment
    FROM (SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL)
    LEFT JOIN segments USING (customer_id))
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer transitions between segments over the last 30 days."""
    clean_df = history(spark, data_dir)
    current_rfm_df = compute_customer_rfm(clean_df)
    cutoff = label_cutoff(
        timestamp_ntz_literal(get_max_timestamp(current_rfm_df, "last_purchase_ts"))
    )
    previous_rfm_df = compute_customer_rfm(clean_df.filter(col("invoice_ts") < cutoff))
    return segment_reports.compute_segment_migration(
        *(
            assign_predefined_segments(spark, data_dir, df)
            for df in (previous_rfm_df, current_rfm_df)
        )
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {sql.SEGMENTS_CTE}, {sql.LABELLED_HISTORY_CTE}, {sql.segments_cte("early_segments", "early_customers")}
SELECT e.cluster_id AS from_cluster, s.cluster_id AS to_cluster, count(*) AS n_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY e.cluster_id) AS share
FROM early_segments e JOIN segments s USING (customer_id) GROUP BY e.cluster_id, s.cluster_id
"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top 10 products by spend, for use in its campaign."""
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return segment_reports.get_segment_top_products(
        history(spark, data_dir),
        assign_predefined_segments(spark, data_dir),
        catalog_df,
    )


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH {sql.SEGMENTS_CTE}
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY sum(total_amount) DESC, stock_code)::INT AS position,
    stock_code, brand, sum(total_amount)::DOUBLE AS amount, count(DISTINCT customer_id) AS n_buyers
FROM clean JOIN segments USING (customer_id) LEFT JOIN product_catalog USING (stock_code)
WHERE stock_code IS NOT NULL GROUP BY cluster_id, stock_code, brand QUALIFY position <= 10
"""


def segment_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules within each segment."""
    rules_df = segment_reports.segment_pair_rules(
        history(spark, data_dir), assign_predefined_segments(spark, data_dir)
    )
    return format_rule_sides(rules_df).select(
        "cluster_id", *RULE_SIDES, "freq", "confidence", "lift"
    )


SEGMENT_PAIR_RULES_SQL = f"""
WITH RECURSIVE {sql.SEGMENTS_CTE},
{sql.baskets("basket_items", "clean JOIN segments USING (customer_id)", group="cluster_id")},
{sql.itemsets("itemsets", "basket_items", may_grow="len(h.items) = 1")}, {sql.rules("rules", "itemsets")}
SELECT grp AS cluster_id, antecedent, consequent, freq, confidence, lift FROM rules
"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's mean silhouette score, using all customers."""
    return segment_reports.compute_segment_silhouette(
        assign_predefined_segments(spark, data_dir)
    )


SEGMENT_SILHOUETTE_SQL = f"""
WITH {sql.SEGMENTS_CTE}, gaps AS (
    SELECT p.customer_id, p.cluster_id, q.cluster_id AS other_id,
        avg((p.recency_z - q.recency_z) ** 2 + (p.frequency_z - q.frequency_z) ** 2
            + (p.monetary_z - q.monetary_z) ** 2) AS gap
    FROM segments p LEFT JOIN segments q ON p.customer_id <> q.customer_id GROUP BY ALL
), sides AS (
    SELECT cluster_id, min(gap) FILTER (other_id = cluster_id) AS a, min(gap) FILTER (other_id <> cluster_id) AS b
    FROM gaps GROUP BY customer_id, cluster_id)
SELECT cluster_id, count(*) AS n_customers, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM sides GROUP BY cluster_id
"""


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run K-Means from the predefined centroids until assignments converge; return centroids, sizes and costs."""
    initial_centroids_df = read_table(spark, data_dir, "segment_centres")
    fitted_centroids_df = segments.refit_centres(
        standardized_rfm(spark, data_dir), initial_centroids_df
    )
    return fitted_centroids_df.select(
        "cluster_id", *RFM_Z_COLUMNS, "n_customers", "cost"
    )


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best K-Means fit for each k from 2 to 8, for choosing the segment count by the elbow method."""
    return segments.compare_segment_counts(standardized_rfm(spark, data_dir))


def log_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments on log-scaled RFM values so that a few outliers do not form their own cluster."""
    segments_df = segments.fit_log_segments(
        compute_customer_rfm(history(spark, data_dir))
    )
    return segments_df.select("customer_id", *RFM_Z_COLUMNS, "cluster_id")
