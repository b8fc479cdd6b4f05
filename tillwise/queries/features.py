"""Customer and product features."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers, products, sketches, snapshots
from tillwise.plans import publishing
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import history
from tillwise.scratch import new_scratch_path


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return customers.compute_customer_rfm(history(spark, data_dir)).select(
        "customer_id", "last_purchase_ts", *customers.RFM_COLUMNS
    )


CUSTOMER_RFM_SQL = f"""
WITH {sql.CUSTOMERS_CTE} SELECT customer_id, last_purchase_ts, recency, frequency, monetary FROM customers
"""


def customer_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's count and share of morning and night invoice lines."""
    return customers.compute_customer_dayparts(history(spark, data_dir))


CUSTOMER_DAYPARTS_SQL = f"""
WITH {sql.CUSTOMERS_CTE}
SELECT customer_id, morning_lines, night_lines, total_lines, morning_ratio, night_ratio FROM customers
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer feature table: RFM plus the morning and night purchase ratios."""
    return customers.customer_features(history(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"""
WITH {sql.CUSTOMERS_CTE} SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio FROM customers
"""


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's distinct invoice count and average quantity per line."""
    return products.product_features(history(spark, data_dir))


PRODUCT_FEATURES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT stock_code, count(DISTINCT invoice_no) AS purchase_frequency, avg(quantity) AS avg_order_quantity
FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def product_repurchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each product's buyers who bought it on more than one invoice."""
    return products.compute_product_repurchase_rates(history(spark, data_dir))


PRODUCT_REPURCHASE_RATES_SQL = f"""
WITH {sql.CLEAN_CTE}, buyers AS (
    SELECT stock_code, min(invoice_no) <> max(invoice_no) AS came_back FROM clean
    WHERE stock_code IS NOT NULL GROUP BY stock_code, customer_id)
SELECT stock_code, count(*) AS n_buyers, count(*) FILTER (came_back) AS n_repeat_buyers,
    n_repeat_buyers / n_buyers AS repurchase_rate
FROM buyers GROUP BY stock_code
"""


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple descriptions, which basket mining treats as separate items."""
    return products.find_description_conflicts(history(spark, data_dir))


DESCRIPTION_CONFLICTS_SQL = f"""
WITH {sql.CLEAN_CTE}, usage AS (
    SELECT stock_code, description, count(*) AS n FROM clean
    WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL)
SELECT stock_code, count(*) AS n_descriptions, sum(n)::BIGINT AS n_lines,
    first(description ORDER BY n DESC, description) AS main_description, max(n) / sum(n) AS main_share
FROM usage GROUP BY stock_code HAVING count(*) > 1
"""


def monthly_rfm_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end RFM snapshots, partitioned by month, and read them back."""
    output_dir = new_scratch_path(spark, "monthly-rfm")
    publishing.backfill_monthly_rfm(history(spark, data_dir), output_dir)
    return publishing.read_monthly_rfm(spark, output_dir)


MONTHLY_RFM_BACKFILL_SQL = f"""
WITH {sql.CLEAN_CTE}, seen AS (
    SELECT month, customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice_no) AS frequency,
        sum(total_amount)::DOUBLE AS monetary
    FROM (SELECT DISTINCT date_trunc('month', invoice_ts)::DATE AS month FROM clean)
    JOIN clean ON invoice_ts < month + INTERVAL 1 MONTH
    GROUP BY month, customer_id)
SELECT month, customer_id, 1 + {sql.days_between("last_ts", "max(last_ts) OVER (PARTITION BY month)")} AS recency,
    frequency, monetary
FROM seen
"""


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM quintile scores (1-5). Scores are rank-based, so they are robust to outliers."""
    return customers.compute_rfm_scores(
        customers.compute_customer_rfm(history(spark, data_dir))
    )


RFM_QUINTILE_SCORES_SQL = f"""
WITH {sql.CUSTOMERS_CTE}
SELECT *, concat(r_score, f_score, m_score) AS rfm_code
FROM (
    SELECT customer_id,
        (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
    FROM customers)
"""


def cohort_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate of each monthly acquisition cohort by months since first purchase."""
    return snapshots.compute_cohort_repurchase(history(spark, data_dir))


COHORT_REPURCHASE_SQL = f"""
WITH {sql.CLEAN_CTE}, placed AS (
    SELECT customer_id, total_amount, invoice_ts,
        date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM clean
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(range(1 + date_diff('month', cohort_month, (SELECT max(invoice_ts)::DATE FROM clean))))::INT
            AS months_since
    FROM placed GROUP BY cohort_month)
SELECT g.cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS n_buyers,
    n_buyers / cohort_size AS repurchase_rate, coalesce(sum(total_amount), 0)::DOUBLE AS amount
FROM grid g LEFT JOIN placed p
    ON p.cohort_month = g.cohort_month AND date_diff('month', p.cohort_month, invoice_ts::DATE) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
"""


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of invoices and buyers for each product."""
    return sketches.estimate_product_reach(history(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and cumulative distinct customers per day. Their ratio gives the repurchase trend."""
    return sketches.estimate_active_customers(history(spark, data_dir))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate RFM percentiles for use as scoring and outlier thresholds."""
    return sketches.estimate_feature_quantiles(
        customers.compute_customer_rfm(history(spark, data_dir))
    )
