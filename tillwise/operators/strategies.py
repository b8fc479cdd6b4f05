"""Assign a marketing strategy to each segment by matching keywords in the segment name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillwise import schemas
from tillwise.operators.segment_reports import (
    SEGMENT_KEY,
    compute_segment_repurchase_stats,
)
from tillwise.scratch import small_rows
from tillwise.sources.tables import create_literal_df

UNSEGMENTED = "unsegmented"

# (rule number, keyword, strategy) rows, used when no rules table is provided. The empty keyword is the fallback.
DEFAULT_RULES = (
    (
        1,
        "high_value_active",
        "Membership upgrade, early access to new products and cashback",
    ),
    (
        2,
        "mid_value_potential",
        "Rewards for ordering more often, related-product offers and limited-time discounts",
    ),
    (
        3,
        "high_churn_risk",
        "Large win-back coupon, a personal text message and returning-customer prices",
    ),
    (4, "", "Small coupon with no minimum spend and occasion-based marketing"),
)


def build_default_strategy_rules(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_RULES`` as a DataFrame."""
    return create_literal_df(spark, DEFAULT_RULES, schemas.STRATEGY_RULES)


def with_strategy(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``strategy`` of the lowest-numbered rule whose keyword is a substring of ``segment``, else null."""
    sorted_rules = sorted(
        small_rows(rules, "strategy rules"), key=lambda rule: rule.rule_no
    )
    matches = [
        when(col("segment").contains(rule.keyword), rule.strategy)
        for rule in sorted_rules
    ]
    return df.withColumn("strategy", coalesce(*matches, lit(None).cast("string")))


def segment_strategies(labelled: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each segment's repurchase rate and strategy. The rate is informational and does not affect the choice."""
    return with_strategy(
        compute_segment_repurchase_stats(labelled).select(
            *SEGMENT_KEY, "repurchase_rate"
        ),
        rules,
    )


def build_campaign_audiences(
    raw_lines: DataFrame, segments: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return every known customer's segment and strategy. Customers without a valid purchase are ``unsegmented``."""
    customer_ids = raw_lines.select("customer_id").dropna().distinct()
    audiences = customer_ids.join(
        segments.select("customer_id", *SEGMENT_KEY).hint("merge"),
        "customer_id",
        "left",
    )
    return with_strategy(audiences.fillna(UNSEGMENTED, ["segment"]), rules)
