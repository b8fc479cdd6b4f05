"""Association rules, derived from an itemset table without rescanning the baskets.

A rule table has ``antecedent`` and ``consequent`` (sorted arrays), the basket counts ``freq``, ``antecedent_freq``,
``consequent_freq`` and ``n_baskets``, and ``support``, ``confidence`` and ``lift``.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    format_string,
    inline,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from tillwise.functions.itemsets import (
    REPORT_SEPARATOR,
    full_mask,
    format_itemset,
    select_by_mask,
    rule_side_label,
    single_item_masks,
)
from tillwise.functions.numbers import min_count_for_share, round_metric
from tillwise.operators.itemsets import count_itemsets, support
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import top_k_overall
from tillwise.scratch import materialize

MIN_CONFIDENCE = 0.1
RULE_SIDES = ("antecedent", "consequent")


def generate_association_rules(
    itemsets: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    by: Sequence[str] = (),
    single_consequent: bool = False,
) -> DataFrame:
    """Split itemsets into rules with non-empty sides and keep those meeting ``min_confidence`` on integer counts."""
    itemsets = materialize(itemsets)
    all_masks = sequence(lit(1).cast("bigint"), full_mask("items") - 1)
    mask = col("mask")
    candidates = (
        _repartition_for_explode(itemsets.filter(size("items") > 1), "items")
        .withColumn(
            "mask",
            explode(single_item_masks("items") if single_consequent else all_masks),
        )
        .withColumns(
            {
                "antecedent": select_by_mask("items", bitwise_not(mask)),
                "consequent": select_by_mask("items", mask),
            }
        )
        .drop("mask")
    )
    for side in RULE_SIDES:
        candidates = _with_freq(candidates, side, f"{side}_freq", itemsets, by)
    confidence = col("freq") / col("antecedent_freq")
    return candidates.filter(_meets_min_confidence(min_confidence)).withColumns(
        {
            "support": support(),
            "confidence": confidence,
            "lift": confidence / (col("consequent_freq") / col("n_baskets")),
        }
    )


def with_interest_measures(rules: DataFrame) -> DataFrame:
    """Add interest measures that, unlike confidence, account for the popularity of the consequent.

    ``leverage`` is the observed support minus the support expected under independence. ``conviction`` is the rule's
    expected failure rate under independence divided by its observed failure rate; null if it never fails.
    ``kulczynski`` is the mean of the confidence in both directions.
    """
    antecedent_support, consequent_support = (
        col(f"{side}_freq") / col("n_baskets") for side in RULE_SIDES
    )
    return rules.withColumns(
        {
            "leverage": col("support") - antecedent_support * consequent_support,
            "conviction": try_divide(1 - consequent_support, 1 - col("confidence")),
            "kulczynski": (col("confidence") + col("freq") / col("consequent_freq"))
            / 2,
        }
    )


def format_rule_sides(rules: DataFrame) -> DataFrame:
    """Format the antecedent and consequent arrays as strings."""
    return rules.withColumns({side: format_itemset(side) for side in RULE_SIDES})


def top_rules(rules: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rules by confidence, numbered, shortened and rounded for reporting."""
    formatted = rules.withColumns(
        {side: format_itemset(side, REPORT_SEPARATOR) for side in RULE_SIDES}
    )
    return top_k_overall(formatted, k, [desc("confidence"), *RULE_SIDES]).select(
        format_string("Rule %d", "position").alias("rule_label"),
        *(rule_side_label(col(side)).alias(side) for side in RULE_SIDES),
        round_metric(col("support"), 6).alias("support"),
        round_metric(col("confidence"), 4).alias("confidence"),
        round_metric(col("lift"), 2).alias("lift"),
    )


def with_rule_stats(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``n_rules``, the number of rules generated from each itemset, and their ``best_confidence``."""
    rule_stats = rules.groupBy("items").agg(
        count("*").alias("n_rules"), F.max("confidence").alias("best_confidence")
    )
    return itemsets.join(rule_stats, "items", "left").fillna(0, ["n_rules"])


def find_productive_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rules whose confidence exceeds that of every proper subset of their antecedent, even the empty set."""
    all_rules = materialize(
        generate_association_rules(itemsets, min_confidence=0).drop("items")
    )
    subrules = all_rules.select(
        col("antecedent").alias("part"),
        "consequent",
        col("freq").alias("part_hits"),
        col("antecedent_freq").alias("part_freq"),
    )
    antecedent_subsets = (
        all_rules.filter(_meets_min_confidence(min_confidence))
        .withColumn(
            "mask",
            explode(sequence(lit(0).cast("bigint"), full_mask("antecedent") - 1)),
        )
        .withColumn("part", select_by_mask("antecedent", col("mask")))
    )
    # Only the empty subset has no matching rule. Every basket contains it, so fall back to the overall counts.
    subrule_freq = coalesce("part_hits", "consequent_freq")
    subset_freq = coalesce("part_freq", "n_baskets")
    exceeds_subrule = _multiply_as_decimal(
        col("freq"), subset_freq
    ) > _multiply_as_decimal(subrule_freq, col("antecedent_freq"))
    return (
        lookup(antecedent_subsets, subrules, ["part", "consequent"], "left")
        .groupBy(*RULE_SIDES, "freq", "confidence")
        .agg(
            F.max(subrule_freq / subset_freq).alias("simpler_confidence"),
            every(exceeds_subrule).alias("is_productive"),
        )
        .filter("is_productive")
        .drop("is_productive")
    )


def sweep_thresholds(
    itemsets: DataFrame,
    support_permilles: Sequence[int],
    confidence_percents: Sequence[int],
) -> DataFrame:
    """Count the itemsets and rules for each pair of thresholds. ``itemsets`` must be mined at the lowest support."""
    rules = generate_association_rules(itemsets, min(confidence_percents) / 100)
    combined = itemsets.select(
        "freq", "n_baskets", size("items").alias("n_items")
    ).unionByName(
        rules.select("freq", "n_baskets", "antecedent_freq"), allowMissingColumns=True
    )

    def build_stats_expr(permille: int, percent: int) -> Column:
        is_frequent = col("freq") * 1000 >= col("n_baskets") * permille
        n_items = when(is_frequent, col("n_items"))
        return struct(
            lit(permille).alias("support_permille"),
            lit(percent).alias("confidence_percent"),
            count(n_items).alias("n_itemsets"),
            coalesce(F.max(n_items), lit(0)).alias("max_items"),
            count_if(
                is_frequent & (col("freq") * 100 >= col("antecedent_freq") * percent)
            ).alias("n_rules"),
        )

    stats_exprs = [
        build_stats_expr(*thresholds)
        for thresholds in product(support_permilles, confidence_percents)
    ]
    return combined.agg(array(*stats_exprs).alias("cells")).select(inline("cells"))


def evaluate_rules(
    itemsets: DataFrame,
    holdout_lines: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Generate rules and count the later baskets where each applies (``late_matches``) and holds (``late_hits``)."""
    holdout_counts = materialize(
        count_itemsets(holdout_lines, itemsets.select("items"))
    )
    matched = _with_freq(
        generate_association_rules(itemsets, min_confidence),
        "antecedent",
        "late_matches",
        holdout_counts,
    )
    evaluated = _with_freq(matched, "items", "late_hits", holdout_counts)
    return evaluated.withColumn(
        "late_confidence", try_divide("late_hits", "late_matches")
    )


def _with_freq(
    rules: DataFrame,
    itemset_col: str,
    output_col: str,
    itemsets: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the frequency of the itemset in ``itemset_col`` as ``output_col``. Popular items skew the join key."""
    keyed_rules = rules.select(
        *by, col(itemset_col).alias("items"), struct("*").alias("rule")
    )
    return lookup(keyed_rules, itemsets, [*by, "items"]).select(
        "rule.*", col("freq").alias(output_col)
    )


def _meets_min_confidence(min_confidence: float) -> Column:
    return col("freq") >= min_count_for_share(col("antecedent_freq"), min_confidence)


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before an explode; Spark would otherwise run the small input as a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
