"""Clean raw invoice lines, keeping those with a customer ID, a positive quantity and price, and a valid timestamp.

Cleaning needs no shuffle and also works on streams. Duplicate lines are kept, and extra columns pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from tillwise.functions.columns import evaluate_once
from tillwise.functions.numbers import to_report_amount, ratio_or_zero
from tillwise.functions.times import (
    DEFAULT_TIME_FORMATS,
    invoice_time,
    is_invoice_time,
    parse_valid_invoice_time,
)
from tillwise.operators.dedup import deduplicate
from tillwise.operators.joins import with_group_totals
from tillwise.scratch import materialize
from tillwise.sources.tables import create_literal_df

OUTCOME_KEPT = "kept"
# Possible outcomes for a line, in the order the validation checks are applied.
CLEANING_OUTCOMES = (
    "no_customer",
    "bad_quantity",
    "bad_price",
    "bad_date",
    OUTCOME_KEPT,
)

PREVIEW_COLUMNS = ("invoice_no", "customer_id", "quantity", "total_amount")


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop guest purchases, which have a null ``customer_id``."""
    return lines.filter(col("customer_id").isNotNull())


def filter_positive_sales(lines: DataFrame) -> DataFrame:
    """Drop returns, adjustments and zero-price lines, along with lines that have a null quantity or price."""
    return lines.filter(_is_positive("quantity") & _is_positive("unit_price"))


def with_invoice_time(
    lines: DataFrame, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Replace the ``invoice_date`` string with a parsed ``invoice_ts``, which is null for invalid dates."""
    return _with_invoice_ts(
        lines, evaluate_once(invoice_time(col("invoice_date"), *time_formats))
    )


def parse_invoice_time(
    lines: DataFrame, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Replace the ``invoice_date`` string with a parsed ``invoice_ts`` and drop lines with invalid dates."""
    raw_date = col("invoice_date")
    if tuple(time_formats) != DEFAULT_TIME_FORMATS:
        return with_invoice_time(lines, time_formats).dropna(subset=["invoice_ts"])
    # Filter on the raw string so that jobs that never use the timestamp can skip parsing it.
    return _with_invoice_ts(
        lines.filter(is_invoice_time(raw_date)), parse_valid_invoice_time(raw_date)
    )


def add_line_amount(lines: DataFrame) -> DataFrame:
    """Add ``total_amount``: quantity times price as an exact decimal, so sums don't depend on row order."""
    return lines.withColumn("total_amount", col("quantity") * col("unit_price"))


def clean_lines(
    lines: DataFrame, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Apply all cleaning steps."""
    return add_line_amount(
        parse_invoice_time(filter_positive_sales(drop_anonymous(lines)), time_formats)
    )


def clean_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Apply the ``clean_lines`` rules to lines already parsed by ``with_invoice_time``."""
    return add_line_amount(
        filter_positive_sales(drop_anonymous(parsed_df)).filter(
            col("invoice_ts").isNotNull()
        )
    )


def is_valid_parsed_line() -> Column:
    """Return a predicate that is true for the lines that ``clean_parsed_lines`` keeps."""
    is_sale = _is_positive("quantity") & _is_positive("unit_price")
    return col("customer_id").isNotNull() & is_sale & col("invoice_ts").isNotNull()


def clean_feed_messages(feed: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Clean the till feed and deduplicate it by ``message_id``, optionally keeping only that key and ``columns``."""
    lines = clean_lines(feed)
    return deduplicate(
        lines.select("message_id", *columns) if columns else lines, ["message_id"]
    )


def with_cleaning_outcome(lines: DataFrame) -> DataFrame:
    """Parse lines as in ``clean_lines`` without dropping any, and add the first matching ``CLEANING_OUTCOMES`` value."""
    checks = (
        col("customer_id").isNotNull(),
        _is_positive("quantity"),
        _is_positive("unit_price"),
        col("invoice_ts").isNotNull(),
    )
    failure_reasons = [
        when(~check.eqNullSafe(True), reason)
        for check, reason in zip(checks, CLEANING_OUTCOMES)
    ]
    parsed_df = _with_invoice_ts(
        lines, evaluate_once(invoice_time(col("invoice_date")))
    )
    return add_line_amount(parsed_df).withColumn(
        "outcome", coalesce(*failure_reasons, lit(OUTCOME_KEPT))
    )


def build_cleaning_audit(lines: DataFrame) -> DataFrame:
    """Return line, invoice and customer counts and the total amount for each of ``CLEANING_OUTCOMES``."""
    # Pre-aggregate by invoice so that the two distinct counts don't expand every line.
    outcome_totals = materialize(
        with_cleaning_outcome(lines)
        .groupBy("outcome", "invoice_no", "customer_id")
        .agg(count("*").alias("n_lines"), F.sum("total_amount").alias("amount"))
        .groupBy("outcome")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("invoice_no").alias("n_invoices"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum("amount").alias("amount"),
        )
    )
    outcomes = create_literal_df(
        lines.sparkSession,
        [(outcome,) for outcome in CLEANING_OUTCOMES],
        "outcome string",
    )
    audit = outcomes.join(broadcast(outcome_totals), "outcome", "left").fillna(
        0, ["n_lines", "n_invoices", "n_customers"]
    )
    return with_group_totals(
        audit, outcome_totals.agg(F.sum("n_lines").alias("all_lines")), ()
    ).select(
        "outcome",
        "n_lines",
        ratio_or_zero(col("n_lines"), col("all_lines")).alias("line_share"),
        "n_invoices",
        "n_customers",
        to_report_amount(col("amount")).alias("amount"),
    )


def preview_lines(clean_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` earliest clean lines for manual inspection."""
    return (
        clean_df.orderBy("invoice_ts", *PREVIEW_COLUMNS)
        .limit(n)
        .select(*PREVIEW_COLUMNS)
    )


def _is_positive(col_name: str) -> Column:
    return col(col_name) > 0


def _with_invoice_ts(lines: DataFrame, parsed_ts: Column) -> DataFrame:
    return lines.withColumn("invoice_date", parsed_ts).withColumnRenamed(
        "invoice_date", "invoice_ts"
    )
