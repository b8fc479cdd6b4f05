"""Association rule mining, evaluation and recommendation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.times import timestamp_ntz_literal
from tillwise.operators import rules
from tillwise.operators.baskets import select_basket_lines
from tillwise.operators.customers import label_cutoff, get_max_timestamp
from tillwise.operators.itemsets import frequent_itemsets
from tillwise.operators.joins import lookup
from tillwise.operators.recommend import build_recommendation_rules, recommend
from tillwise.operators.rules import RULE_SIDES, format_rule_sides
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import history, mine_history_itemsets
from tillwise.scratch import materialize
from tillwise.sources.tables import read_table

RULE_COLUMNS = (*RULE_SIDES, "freq", "support", "confidence", "lift")

SWEEP_SUPPORT_PERMILLES = (5, 10, 20, 50)
SWEEP_CONFIDENCE_PERCENTS = (10, 30, 50, 80)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with at least 1% support and 10% confidence, including multi-item antecedents and consequents."""
    return format_rule_sides(
        rules.generate_association_rules(mine_history_itemsets(spark, data_dir))
    ).select(*RULE_COLUMNS)


ASSOCIATION_RULES_SQL = (
    f"WITH RECURSIVE {sql.RULES_CTE} SELECT {', '.join(RULE_COLUMNS)} FROM rules"
)


def rule_interest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's leverage, conviction and Kulczynski measure to distinguish association from popularity."""
    measures_df = rules.with_interest_measures(
        rules.generate_association_rules(mine_history_itemsets(spark, data_dir))
    )
    return format_rule_sides(measures_df).select(
        *RULE_SIDES, "leverage", "conviction", "kulczynski"
    )


RULE_INTEREST_MEASURES_SQL = f"""
WITH RECURSIVE {sql.RULES_CTE}
SELECT antecedent, consequent, support - support / lift AS leverage,
    antecedent_freq * (1 - consequent_freq / n_baskets) / nullif(antecedent_freq - freq, 0) AS conviction,
    (freq / antecedent_freq + freq / consequent_freq) / 2 AS kulczynski
FROM rules
"""


def top_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rules by confidence, numbered and formatted for a report."""
    return rules.top_rules(
        rules.generate_association_rules(mine_history_itemsets(spark, data_dir))
    )


TOP_RULES_REPORT_SQL = f"""
WITH RECURSIVE {sql.RULES_CTE}, texts AS (
    SELECT {sql.join_sorted("given", ", ")} AS a, {sql.join_sorted("offered", ", ")} AS c, support, confidence, lift,
        row_number() OVER (ORDER BY confidence DESC, a, c) AS place
    FROM rules)
SELECT 'Rule ' || place AS rule_label,
    CASE WHEN length(a) > 30 THEN left(a, 30) || '...' ELSE a END AS antecedent,
    CASE WHEN length(c) > 30 THEN left(c, 30) || '...' ELSE c END AS consequent,
    {sql.round_half_even("support", 6)} AS support, {sql.round_half_even("confidence", 4)} AS confidence,
    {sql.round_half_even("lift", 2)} AS lift
FROM texts WHERE place <= 5
"""


def product_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between catalog product types. At this level, baskets are dense and itemsets are long."""
    return _mine_catalog_rules(spark, data_dir, "product_type")


PRODUCT_TYPE_RULES_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE},
{sql.baskets("basket_items", "clean JOIN product_catalog USING (stock_code)", item="product_type")},
{sql.itemsets("itemsets", "basket_items")}, {sql.rules("rules", "itemsets")}
SELECT {", ".join(RULE_COLUMNS)} FROM rules
"""


def brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between catalog brands, for planning joint promotions with suppliers."""
    return _mine_catalog_rules(spark, data_dir, "brand")


BRAND_RULES_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE},
{sql.baskets("basket_items", "clean JOIN product_catalog USING (stock_code)", item="brand")},
{sql.itemsets("itemsets", "basket_items")}, {sql.rules("rules", "itemsets")}
SELECT {", ".join(RULE_COLUMNS)} FROM rules
"""


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with higher confidence than every more general rule with the same consequent."""
    return format_rule_sides(
        rules.find_productive_rules(mine_history_itemsets(spark, data_dir))
    )


PRODUCTIVE_RULES_SQL = f"""
WITH RECURSIVE {sql.RULES_CTE}
SELECT r.antecedent, r.consequent, r.freq, r.confidence,
    greatest(r.consequent_freq / r.n_baskets, coalesce(max(s.confidence), 0)) AS simpler_confidence
FROM rules r LEFT JOIN rules_splits s
    ON s.offered = r.offered AND len(s.given) < len(r.given) AND list_has_all(r.given, s.given)
GROUP BY r.antecedent, r.consequent, r.freq, r.confidence, r.consequent_freq, r.n_baskets
HAVING r.confidence > simpler_confidence
"""


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules for 16 support and confidence threshold combinations from a single mining run."""
    itemsets_df = mine_history_itemsets(
        spark, data_dir, min(SWEEP_SUPPORT_PERMILLES) / 1000
    )
    return rules.sweep_thresholds(
        itemsets_df, SWEEP_SUPPORT_PERMILLES, SWEEP_CONFIDENCE_PERCENTS
    )


RULE_THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.baskets("basket_items", "clean")},
{sql.itemsets("itemsets", "basket_items", permille=5)}, {sql.rules("rules", "itemsets")}
SELECT s AS support_permille, c AS confidence_percent,
    (SELECT count(*) FROM itemsets WHERE freq * 1000 >= n_baskets * s) AS n_itemsets,
    (SELECT coalesce(max(n_items), 0) FROM itemsets WHERE freq * 1000 >= n_baskets * s) AS max_items,
    (SELECT count(*) FROM rules WHERE freq * 1000 >= n_baskets * s AND freq * 100 >= antecedent_freq * c) AS n_rules
FROM (VALUES (5), (10), (20), (50)) supports(s), (VALUES (10), (30), (50), (80)) confidences(c)
"""


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 30 days of sales, mine rules from the earlier data, and evaluate them on the holdout."""
    clean_df = history(spark, data_dir)
    is_before_cutoff = col("invoice_ts") < label_cutoff(
        timestamp_ntz_literal(get_max_timestamp(clean_df))
    )
    train_itemsets_df = frequent_itemsets(
        select_basket_lines(clean_df.filter(is_before_cutoff))
    )
    evaluated_df = rules.evaluate_rules(
        train_itemsets_df,
        materialize(select_basket_lines(clean_df.filter(~is_before_cutoff))),
    )
    return format_rule_sides(evaluated_df).select(
        *RULE_SIDES,
        col("confidence").alias("early_confidence"),
        "late_matches",
        "late_hits",
        "late_confidence",
    )


RULE_HOLDOUT_CHECK_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.CUTOFF_SPLIT_CTE}, {sql.baskets("early_items", "early")},
{sql.baskets("late_items", "late")}, {sql.itemsets("itemsets", "early_items")}, {sql.rules("rules", "itemsets")}
SELECT *, late_hits / nullif(late_matches, 0) AS late_confidence
FROM (
    SELECT antecedent, consequent, confidence AS early_confidence,
        {sql.count_baskets_containing("late_items", "given")} AS late_matches, {sql.count_baskets_containing("late_items", "items")} AS late_hits
    FROM rules)
"""


def customer_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three items each customer has not yet purchased, ranked by rule confidence."""
    rules_df = build_recommendation_rules(mine_history_itemsets(spark, data_dir))
    purchases_df = history(spark, data_dir).select(
        "customer_id", col("description").alias("item")
    )
    return recommend(purchases_df, "customer_id", rules_df, k=3).withColumnRenamed(
        "item", "description"
    )


CUSTOMER_CROSS_SELL_SQL = f"""
WITH RECURSIVE {sql.RULES_CTE}, {sql.offers("offers", "clean", "customer_id")}
SELECT customer_id, position, item AS description, confidence FROM offers WHERE position <= 3
"""


def _mine_catalog_rules(spark: SparkSession, data_dir: str, item_col: str) -> DataFrame:
    catalog_df = read_table(spark, data_dir, "product_catalog").select(
        "stock_code", item_col
    )
    lines_df = lookup(
        history(spark, data_dir).select("invoice_no", "stock_code"),
        catalog_df,
        ["stock_code"],
    )
    rules_df = rules.generate_association_rules(
        frequent_itemsets(select_basket_lines(lines_df, item_col))
    )
    return format_rule_sides(rules_df).select(*RULE_COLUMNS)
