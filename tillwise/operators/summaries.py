"""Summary statistics for a run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tillwise.functions.numbers import min_count_for_share
from tillwise.functions.times import shift_days, timestamp_ntz_literal
from tillwise.operators.customers import label_cutoff, get_max_timestamp
from tillwise.operators.sampling import HOLDOUT_FRACTION
from tillwise.scratch import materialize


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return the row count of each named table."""
    counts = (
        df.agg(lit(name).alias("table"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def build_run_summary(clean_lines: DataFrame) -> DataFrame:
    """Return one row of reference timestamps, row counts, split sizes and the repurchase rate, from a single scan."""
    # stock_code is null in the customer grouping set, and customer_id is null in the product grouping set.
    aggregates = materialize(
        clean_lines.groupingSets(
            [["customer_id"], ["stock_code"]], "customer_id", "stock_code"
        ).agg(F.max("invoice_ts").alias("last_ts"), count("*").alias("n_lines"))
    )
    latest_ts = timestamp_ntz_literal(get_max_timestamp(aggregates, "last_ts"))
    is_customer = col("customer_id").isNotNull()
    n_customers = count("customer_id")
    n_holdout = min_count_for_share(n_customers, HOLDOUT_FRACTION, at_least=0)
    return aggregates.agg(
        latest_ts.alias("latest_ts"),
        shift_days(latest_ts, 1).alias("reference_ts"),
        label_cutoff(latest_ts).alias("cutoff_ts"),
        coalesce(F.sum(when(is_customer, col("n_lines"))), lit(0)).alias("n_lines"),
        n_customers.alias("n_customers"),
        count("stock_code").alias("n_products"),
        (n_customers - n_holdout).alias("n_training"),
        n_holdout.alias("n_held_out"),
        avg(
            when(is_customer, col("last_ts") >= label_cutoff(latest_ts)).cast("int")
        ).alias("repurchase_rate"),
    )
