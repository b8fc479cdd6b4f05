"""Exact frequent itemset mining in bounded memory, for itemsets of any size.

MLlib's FP-Growth builds each item's tree from all of its baskets in one task, and supports only a single threshold.
This module uses the Count Distribution algorithm of Agrawal and Shafer (1996) instead:

1. Spark counts single items and prunes the infrequent ones, which also bounds the size of every basket.
2. The remaining lines are integer-encoded and shuffled once, into bit matrices of a fixed number of baskets.
3. Candidates are counted across all chunks, and only the globally frequent ones are extended by an item. Each pass
   counts a bounded number of candidates; if there are few, it also counts their extensions, which saves passes.

The input is basket lines: non-null ``invoice_no`` and ``item``, possibly with duplicates. An itemset table has the
columns ``items`` (sorted), ``freq`` and ``n_baskets``. Both may have leading grouping columns. Groups and frequent
items are encoded as their 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tillwise.functions.itemsets import REPORT_SEPARATOR, itemset_label, format_itemset
from tillwise.functions.numbers import ceil_div, min_count_for_share
from tillwise.functions.times import month_start
from tillwise.operators import levels
from tillwise.operators.joins import collect_in_slices, lookup, with_group_totals
from tillwise.operators.ranking import top_k_overall
from tillwise.scratch import materialize, materialize_as_parquet
from tillwise.session import run_concurrently
from tillwise.sources.tables import create_literal_df

MIN_SUPPORT = 0.01

BASKETS_PER_CHUNK = 2**14
CANDIDATES_PER_PASS = 2**18
LOOKAHEAD_CANDIDATES = 2**13
# If invoices exceed either limit, lines are deduplicated before the baskets are split into chunks.
MAX_INVOICE_LINES = 20_000
MAX_MEAN_INVOICE_LINES = 32


def frequent_itemsets(
    lines: DataFrame,
    min_support: float = MIN_SUPPORT,
    by: Sequence[str] = (),
    min_count: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Return all itemsets that meet both ``min_support`` and ``min_count``, mined separately per ``by`` group.

    ``lines`` is read twice, so materialize it first if it is more expensive than a scan.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    return _mine_itemsets(
        lines,
        min_count_for_share(col("n_baskets"), min_support, min_count),
        by,
        max_size,
    )


def count_items_and_pairs(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return an itemset table of all single items and co-occurring pairs. Intended for lines of frequent items only."""
    return _mine_itemsets(lines, lit(1), by, max_size=2)


def count_itemsets(
    lines: DataFrame,
    itemsets: DataFrame,
    by: Sequence[str] = (),
    basket_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact ``freq`` of each itemset in ``itemsets`` within its group, or 0 if no basket contains it.

    If ``n_baskets`` per group is already known, pass it as ``basket_counts`` to avoid a scan of the lines.
    """
    if basket_counts is None:
        basket_counts = lines.groupBy(*by).agg(
            count_distinct("invoice_no").alias("n_baskets")
        )
    encoded_row = concat(
        array(_group_hash(by), lit(0)), transform("items", lambda item: xxhash64(item))
    )
    itemsets_with_totals = with_group_totals(
        itemsets.select(*by, "items").distinct(), basket_counts, by
    ).fillna(0, ["n_baskets"])
    itemsets = materialize(itemsets_with_totals.withColumn("row", encoded_row))

    vocabulary = itemsets.select(
        *by, explode("items").alias("item"), "n_baskets"
    ).distinct()
    chunks = materialize(
        levels.build_basket_bitmaps(_encode_lines(lines, vocabulary, by).distinct())
    )
    batches = collect_in_slices(itemsets, ["row"], col("row"))
    counts = _union_counts(
        chunks,
        (
            levels.count_levels(chunks, levels.group_into_levels(batch["row"]))
            for batch in batches
        ),
    )
    return (
        itemsets.join(counts, "row", "left")
        .fillna(0, ["freq"])
        .select(*by, "items", "freq", "n_baskets")
    )


def support() -> Column:
    """Return the fraction of baskets that contain an itemset."""
    return (col("freq") / col("n_baskets")).alias("support")


def filter_maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep the itemsets that have no frequent superset."""
    return _drop_subsumed_itemsets(itemsets, ["items"])


def filter_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep the itemsets that have no superset with the same count. All other counts can be derived from these."""
    return _drop_subsumed_itemsets(itemsets, ["items", "freq"])


def top_itemsets(itemsets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` itemsets by support, with short labels. Ties are broken by fewest items, then by text."""
    formatted_df = itemsets.withColumn(
        "text", format_itemset("items", REPORT_SEPARATOR)
    )
    top_df = top_k_overall(formatted_df, k, [desc("freq"), size("items"), "text"])
    return top_df.select(
        "position", itemset_label(col("text")).alias("short_label"), support()
    )


def compute_monthly_support(
    lines: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Count each globally frequent itemset in every non-empty ``month``, dating baskets by earliest ``invoice_ts``."""
    lines = materialize_as_parquet(lines)
    itemsets = frequent_itemsets(lines, min_support)
    first_month = month_start(F.min("invoice_ts")).alias("month")
    invoice_months = materialize(
        lines.groupBy("invoice_no").agg(first_month, count("*").alias("n_lines"))
    )
    basket_counts = materialize(
        invoice_months.groupBy("month").agg(count("*").alias("n_baskets"))
    )
    all_months = explode(basket_counts.agg(collect_list("month")).scalar())
    lines_with_month = lookup(
        _filter_lines_by_items(lines, itemsets),
        invoice_months,
        ["invoice_no"],
        facts_per_key="n_lines",
    )
    return count_itemsets(
        lines_with_month,
        itemsets.select(all_months.alias("month"), "items"),
        ["month"],
        basket_counts,
    )


def _drop_subsumed_itemsets(itemsets: DataFrame, join_keys: list[str]) -> DataFrame:
    """Drop itemsets that match a superset with one item removed. Checking immediate supersets is sufficient."""
    subsets = itemsets.withColumn("extra", explode("items")).withColumn(
        "items", array_remove("items", col("extra"))
    )
    return itemsets.join(subsets.select(*join_keys).distinct(), join_keys, "left_anti")


def _count_item_and_invoice_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_lines`` per item (rows with a null ``invoice_no``) and per invoice (rows with a null ``item``)."""
    grouped = lines.groupingSets(
        [[*by, "item"], [*by, "invoice_no"]], *by, "item", "invoice_no"
    )
    return materialize(grouped.agg(count("*").alias("n_lines")))


def _should_deduplicate_lines(line_counts: DataFrame) -> bool:
    """Check whether invoices are large enough to justify a deduplication shuffle. Duplicates don't affect results."""
    max_lines, mean_lines = (
        line_counts.filter(col("item").isNull())
        .agg(F.max("n_lines"), avg("n_lines"))
        .first()
    )
    return max_lines is not None and (
        max_lines > MAX_INVOICE_LINES or mean_lines > MAX_MEAN_INVOICE_LINES
    )


def _filter_lines_by_items(lines: DataFrame, itemsets: DataFrame) -> DataFrame:
    return lookup(
        lines,
        itemsets.select(explode("items").alias("item")).distinct(),
        ["item"],
        "left_semi",
    )


def _mine_itemsets(
    lines: DataFrame, min_freq: Column, by: Sequence[str], max_size: int | None
) -> DataFrame:
    lines = lines.select(*by, "invoice_no", "item")
    line_counts = _count_item_and_invoice_lines(lines, by)
    basket_counts = line_counts.groupBy(*by).agg(count("invoice_no").alias("n_baskets"))
    candidate_items = with_group_totals(
        line_counts.filter(col("item").isNotNull()), basket_counts, by
    ).filter(col("n_lines") >= min_freq)
    hash_cols = {"group": _group_hash(by), "code": xxhash64("item")}
    vocabulary, should_deduplicate = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize(
                candidate_items.select(*by, "item", "n_baskets").withColumns(hash_cols)
            ),
            lambda: _should_deduplicate_lines(line_counts),
        ],
    )
    encoded_lines = _encode_lines(lines, vocabulary, by)
    chunks = materialize(
        levels.build_basket_bitmaps(
            encoded_lines.distinct() if should_deduplicate else encoded_lines
        )
    )

    def run_passes() -> Iterator[DataFrame]:
        for batch in collect_in_slices(
            vocabulary, [array("group", min_freq, "code").alias("row")], col("group")
        ):
            for singletons in levels.group_into_levels(batch["row"]):
                yield from _search_depth_first(
                    chunks, singletons, max_size, uncounted=[singletons]
                )

    row = col("row")
    item_codes = _union_counts(chunks, run_passes()).select(
        "*",
        row[levels.GROUP].alias("group"),
        explode(F.slice(row, levels.FIRST_ITEM + 1, size(row))).alias("code"),
    )
    grouped_items = lookup(item_codes, vocabulary, ["group", "code"]).groupBy(
        *by, "row", "freq", "n_baskets"
    )
    items = sort_array(collect_list("item")).alias("items")
    return materialize(
        grouped_items.agg(items).select(*by, "items", "freq", "n_baskets")
    )


def _search_depth_first(
    chunks: DataFrame,
    level: np.ndarray,
    max_size: int | None,
    uncounted: Sequence[np.ndarray] = (),
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets among ``uncounted`` and all extensions of ``level``, depth first to limit memory."""

    def count_extensions(candidates: np.ndarray) -> int:
        return (
            0
            if levels.n_items(candidates) == max_size
            else levels.count_candidates(candidates)
        )

    def find_frequent(candidates: Sequence[np.ndarray]) -> DataFrame:
        return levels.count_levels(chunks, candidates).filter(
            col("freq") >= col("row")[levels.NEEDED]
        )

    for frontier in (
        levels.generate_candidates(level, CANDIDATES_PER_PASS)
        if count_extensions(level)
        else ()
    ):
        batch = [*uncounted, frontier]
        uncounted = ()
        lookahead_budget = LOOKAHEAD_CANDIDATES
        while 0 < count_extensions(frontier) <= lookahead_budget:
            [frontier] = levels.generate_candidates(frontier, lookahead_budget)
            batch.append(frontier)
            lookahead_budget -= len(frontier)
        frequent_df = materialize(find_frequent(batch))
        yield frequent_df
        if count_extensions(frontier):
            for frequent_level in levels.group_into_levels(
                frequent_df.filter(size("row") == frontier.shape[1]).toArrow()["row"]
            ):
                yield from _search_depth_first(chunks, frequent_level, max_size)
    if uncounted:
        yield find_frequent(uncounted)


def _group_hash(by: Sequence[str]) -> Column:
    return xxhash64(lit(0), *by)


def _encode_lines(
    lines: DataFrame, vocabulary: DataFrame, by: Sequence[str]
) -> DataFrame:
    return lookup(
        lines.select(*by, "invoice_no", "item"), vocabulary, [*by, "item"]
    ).select(
        _group_hash(by).alias("group"),
        "invoice_no",
        xxhash64("item").alias("item"),
        greatest(ceil_div(col("n_baskets"), BASKETS_PER_CHUNK), lit(1)).alias(
            "n_chunks"
        ),
    )


def _union_counts(chunks: DataFrame, counts: Iterator[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        counts,
        create_literal_df(chunks.sparkSession, [], "row array<bigint>, freq bigint"),
    )
