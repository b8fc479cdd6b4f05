"""Market basket analysis on the point-of-sale (POS) feed, where an invoice's lines can span any micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwise import schemas
from tillwise.functions.numbers import min_count_for_share
from tillwise.operators.baskets import select_basket_lines
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.dedup import deduplicate
from tillwise.operators.itemsets import (
    MIN_SUPPORT,
    count_items_and_pairs,
    frequent_itemsets,
)
from tillwise.operators.joins import lookup, with_join_hint
from tillwise.operators.recommend import (
    OFFERS,
    build_recommendation_rules,
    get_rule_items,
    recommend,
)
from tillwise.operators.rules import (
    MIN_CONFIDENCE,
    RULE_SIDES,
    generate_association_rules,
    format_rule_sides,
)
from tillwise.scratch import materialize
from tillwise.sources import storage
from tillwise.sources.batch_table import BatchTable
from tillwise.sources.buckets import build_key_range_filter
from tillwise.streaming.job import StreamJob

RULE_METRICS = ("freq", "support", "confidence", "lift")


class BasketSuggestionsJob(StreamJob):
    """Maintain one recommended item per basket, using rules mined once from the historical data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.suggestions = BatchTable(
            spark,
            f"{folder}/suggestions",
            "invoice_no string, suggestion string, confidence double",
            ["invoice_no"],
        )

    def prepare(
        self,
        history: DataFrame,
        min_support: float = MIN_SUPPORT,
        min_confidence: float = MIN_CONFIDENCE,
    ) -> None:
        """Mine and save the rules before the first run. Restarts reuse the saved rules."""
        if not storage.is_write_complete(self.spark, f"{self.folder}/offers"):
            rules = build_recommendation_rules(
                frequent_itemsets(select_basket_lines(history), min_support),
                min_confidence,
            )
            storage.write_parquet(rules, f"{self.folder}/offers")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Keep only items that appear in a rule, which bounds the state per basket. Redeliveries are idempotent.
        rule_items = with_join_hint(materialize(get_rule_items(self._offers())))
        matched_lines = select_basket_lines(clean_lines(stream)).join(
            rule_items, "item", "left_semi"
        )
        baskets = matched_lines.groupBy("invoice_no").agg(
            collect_set("item").alias("items")
        )
        return baskets.writeStream.outputMode("update").foreachBatch(self._suggest)

    def result(self) -> DataFrame:
        return self.suggestions.read().filter(col("suggestion").isNotNull())

    def _offers(self) -> DataFrame:
        return storage.read_parquet(self.spark, f"{self.folder}/offers", OFFERS)

    def _suggest(self, baskets: DataFrame, batch_id: int) -> None:
        baskets = materialize(baskets)
        basket_items = baskets.select("invoice_no", explode("items").alias("item"))
        recommendations = recommend(basket_items, "invoice_no", self._offers(), k=1)
        # An updated basket with no matching rule gets a null, which acts as a tombstone for its previous suggestion.
        updates = baskets.join(recommendations.hint("merge"), "invoice_no", "left")
        self.suggestions.append(
            batch_id,
            updates.select("invoice_no", col("item").alias("suggestion"), "confidence"),
        )


class PairRulesJob(StreamJob):
    """Maintain exact pairwise association rules over all baskets seen so far.

    Counting every pair is quadratic in basket size. A pair can only be frequent if both its items are (the Apriori
    property), so pairs are counted only among *tracked* items. An item is tracked from when it becomes frequent
    until it falls below half the support threshold; when tracking starts, its counts are backfilled from the basket
    item log. Otherwise a batch reads only the log's relevant key ranges and recounts baskets that gained a tracked item.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_support: float = MIN_SUPPORT,
        min_confidence: float = MIN_CONFIDENCE,
    ):
        super().__init__(spark, folder)
        self.min_support = min_support
        self.min_confidence = min_confidence
        self.log = BatchTable(
            spark,
            f"{folder}/basket_items",
            "invoice_no string, item string",
            sorted_by="invoice_no",
        )
        # The row with a null item holds the total basket count.
        self.item_counts = BatchTable(
            spark, f"{folder}/item_counts", "item string, freq bigint", key=["item"]
        )
        self.tracked = BatchTable(spark, f"{folder}/tracked_itemsets", schemas.ITEMSETS)
        self.rules = BatchTable(
            spark,
            f"{folder}/rules",
            "antecedent string, consequent string, freq bigint, support double, confidence double, lift double",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        item_and_sentinel = explode(array("item", lit(None)))
        deduplicated = deduplicate(
            select_basket_lines(clean_lines(stream)).withColumn(
                "item", item_and_sentinel
            )
        )
        return deduplicated.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.rules.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        counts, n_baskets = self._count_items(batch_df, batch_id)
        new_lines = batch_df.dropna()
        self.log.append(batch_id, new_lines)

        min_count = min_count_for_share(lit(n_baskets), self.min_support)
        itemsets = self._count_pairs(
            new_lines, counts.filter(col("freq") >= min_count), min_count, batch_id
        )
        self.tracked.replace(
            batch_id, itemsets.withColumn("n_baskets", lit(n_baskets).cast("bigint"))
        )

        rules = generate_association_rules(
            self.tracked.read().filter(col("freq") >= min_count), self.min_confidence
        )
        self.rules.replace(
            batch_id, format_rule_sides(rules).select(*RULE_SIDES, *RULE_METRICS)
        )

    def _count_items(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Upsert the running counts of this batch's items, and return them with the total basket count."""
        deltas = materialize(batch_df.groupBy("item").agg(count("*").alias("freq")))
        previous = self.item_counts.read(before=batch_id)
        is_basket_count = col("item").isNull()
        base_counts = previous.join(
            with_join_hint(deltas.select("item")), "item", "left_semi"
        ).union(previous.filter(is_basket_count))
        counts = materialize(
            base_counts.union(deltas).groupBy("item").agg(F.sum("freq").alias("freq"))
        )
        self.item_counts.append(batch_id, counts)
        return (
            counts.dropna(),
            counts.filter(is_basket_count).agg(F.sum("freq")).first()[0] or 0,
        )

    def _count_pairs(
        self,
        new_lines: DataFrame,
        frequent_items: DataFrame,
        min_count: Column,
        batch_id: int,
    ) -> DataFrame:
        """Return ``items`` and ``freq`` for all tracked items and their pairs, including this batch."""
        previous = self.tracked.read(before=batch_id)
        retained_singletons = previous.filter(
            (size("items") == 1) & (col("freq") * 2 >= min_count)
        )
        tracked_items = materialize(
            retained_singletons.select(
                col("items")[0].alias("item"), lit(True).alias("is_counted")
            )
            .union(frequent_items.select("item", lit(False)))
            .groupBy("item")
            .agg(F.max("is_counted").alias("is_counted"))
        )
        counted_items = materialize(tracked_items.filter("is_counted").select("item"))
        for item_col in (array_min("items"), array_max("items")):
            previous = lookup(
                previous.withColumn("item", item_col),
                counted_items,
                ["item"],
                "left_semi",
            )

        uncounted_lines = lookup(new_lines, tracked_items, ["item"], "left_semi")
        backfill_items = tracked_items.filter(~col("is_counted")).select("item")
        if not backfill_items.isEmpty():
            uncounted_lines = uncounted_lines.unionByName(
                lookup(
                    self.log.read(before=batch_id),
                    backfill_items,
                    ["item"],
                    "left_semi",
                )
            )
        uncounted_lines = materialize(uncounted_lines)
        affected_baskets = materialize(uncounted_lines.select("invoice_no").distinct())
        pruned_log = self.log.read(
            before=batch_id,
            where=build_key_range_filter(affected_baskets, "invoice_no"),
        )
        counted_lines = lookup(
            lookup(pruned_log, counted_items, ["item"], "left_semi"),
            affected_baskets,
            ["invoice_no"],
            "left_semi",
        )

        # Compute count deltas: add each affected basket's new state (+1) and retract its previous state (-1).
        signed_lines = counted_lines.withColumn("sign", explode(lit([1, -1])))
        signed_lines = materialize(
            signed_lines.unionByName(uncounted_lines.withColumn("sign", lit(1)))
        )
        deltas = count_items_and_pairs(signed_lines, by=["sign"]).select(
            "items", col("freq") * col("sign")
        )
        return (
            previous.select("items", "freq")
            .union(deltas)
            .groupBy("items")
            .agg(F.sum("freq").alias("freq"))
        )
