"""Recommend items by applying association rules to a customer's purchases or a basket's contents."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, desc, explode

from tillwise.functions.columns import hash_bucket
from tillwise.operators.bitsets import ItemBitsets, bit_positions
from tillwise.operators.joins import collect_in_slices, lookup
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.rules import MIN_CONFIDENCE, generate_association_rules
from tillwise.scratch import materialize

OFFERS = "antecedent array<string>, item string, confidence double"

HOLDINGS_PER_CHUNK = 100_000


def build_recommendation_rules(
    itemsets_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the association rules that map an ``antecedent`` to a single consequent ``item``."""
    rules_df = generate_association_rules(
        itemsets_df, min_confidence, single_consequent=True
    )
    return rules_df.select(
        "antecedent", col("consequent")[0].alias("item"), "confidence"
    )


def get_rule_items(rules_df: DataFrame) -> DataFrame:
    """Return each distinct ``item`` that appears in a rule. Other items cannot affect recommendations."""
    return rules_df.select(
        explode(array_append("antecedent", col("item"))).alias("item")
    ).distinct()


def recommend(
    purchases_df: DataFrame, id_col: str, rules_df: DataFrame, k: int
) -> DataFrame:
    """Recommend up to ``k`` new items per ``id_col`` value, ranked by the highest confidence of any matching rule.

    ``purchases_df`` holds (``id_col``, ``item``) pairs and may contain duplicates. IDs are hashed into fixed-size
    chunks and each rule is evaluated on a whole chunk at once, which avoids a cross join of IDs and rules.
    """
    rules_df = materialize(rules_df)
    relevant_df = lookup(
        purchases_df.select(id_col, "item"),
        get_rule_items(rules_df),
        ["item"],
        "left_semi",
    )
    relevant_df = materialize(relevant_df.distinct())
    n_chunks = max(math.ceil(relevant_df.count() / HOLDINGS_PER_CHUNK), 1)
    chunks = relevant_df.withColumn("chunk", hash_bucket(n_chunks, id_col)).groupBy(
        "chunk"
    )
    schema = f"{id_col} {purchases_df.schema[id_col].dataType.simpleString()}, item string, confidence double"

    def apply_rules(rules: pa.Table) -> DataFrame:
        return chunks.applyInArrow(
            lambda rows: _select_top_recommendations(rows, rules, id_col, k), schema
        )

    candidates_df = reduce(
        DataFrame.union,
        map(apply_rules, collect_in_slices(rules_df, rules_df.columns, col("item"))),
    )
    top_df = top_k_per_group(candidates_df, k, [desc("confidence"), "item"], [id_col])
    return top_df.select(id_col, "position", "item", "confidence")


def _select_top_recommendations(
    rows: pa.Table, rules: pa.Table, id_col: str, k: int
) -> pa.Table:
    """Apply rules in descending order of confidence, keeping at most ``k`` recommendations per ID."""
    bitsets = ItemBitsets(rows, id_col)
    rules = rules.sort_by([("confidence", "descending"), ("item", "ascending")])
    n_recommended = np.zeros(len(bitsets.holders), np.int32)
    excluded_by_item = {
        item: bitsets.holding([item]) for item in rules["item"].unique().to_pylist()
    }
    index_pairs = [np.empty((2, 0), np.int64)]
    for rule_idx, rule in enumerate(rules.to_pylist()):
        match_mask = (
            bitsets.holding(rule["antecedent"]) & ~excluded_by_item[rule["item"]]
        )
        if match_mask.any():
            excluded_by_item[rule["item"]] |= match_mask
            id_indices = bit_positions(match_mask)
            id_indices = id_indices[n_recommended[id_indices] < k]
            n_recommended[id_indices] += 1
            index_pairs.append(
                np.stack([id_indices, np.full(len(id_indices), rule_idx)])
            )
    id_indices, rule_indices = np.concatenate(index_pairs, axis=1)
    return pa.table(
        {
            id_col: bitsets.holders.take(id_indices),
            "item": rules["item"].take(rule_indices),
            "confidence": rules["confidence"].take(rule_indices),
        }
    )
