"""Persisted frequent itemsets, refreshed as new basket lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tillwise import schemas
from tillwise.operators.itemsets import MIN_SUPPORT, count_itemsets, frequent_itemsets
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources.batch_table import BatchTable


class ItemsetStore:
    """A versioned itemset table. The previous version stays readable until the new one is fully written."""

    def __init__(
        self, spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT
    ):
        self.spark = spark
        self.min_support = min_support
        self.table = BatchTable(spark, folder, schemas.ITEMSETS)

    def read(self) -> DataFrame:
        """Return the frequent itemsets from the last build or refresh."""
        return self.table.read()

    def build(self, lines: DataFrame) -> int:
        """Mine frequent itemsets from basket lines, save them, and return the new version."""
        last_version = self.table.last_batch()
        version = 0 if last_version is None else last_version + 1
        self.table.replace(version, frequent_itemsets(lines, self.min_support))
        return version

    def refresh(
        self, version: int, old_lines: DataFrame, new_lines: DataFrame
    ) -> DataFrame:
        """Mine both inputs into ``version + 1`` and return the itemsets marked as kept, added or dropped.

        ``version`` must have been mined from ``old_lines``. The call is idempotent: a retry returns the same result
        and writes nothing. The result has exact old and new counts, even below the support threshold. These differ
        only in the baskets that received new lines, so only those baskets are recounted.
        """
        if self.table.last_batch() not in (version, version + 1):
            raise ValueError(
                f"Version {version} is neither the current one nor the one before it"
            )
        new_lines = materialize(new_lines)
        affected_invoices = new_lines.select("invoice_no").distinct()
        affected_old_lines, new_itemsets = run_concurrently(
            self.spark,
            [
                lambda: materialize(
                    lookup(old_lines, affected_invoices, ["invoice_no"], "left_semi")
                ),
                lambda: frequent_itemsets(
                    old_lines.unionByName(new_lines), self.min_support
                ),
            ],
        )

        old_freq = col("old_freq")
        new_freq = col("new_freq")
        old_itemsets = self.table.read(before=version + 1)
        joined_df = materialize(
            _counts(old_itemsets, "old_freq").join(
                _counts(new_itemsets, "new_freq"), "items", "full"
            )
        )
        added_or_dropped = materialize(
            joined_df.filter(old_freq.isNull() | new_freq.isNull()).select("items")
        )
        counts_before, counts_after = run_concurrently(
            self.spark,
            [
                lambda: _counts(
                    count_itemsets(affected_old_lines, added_or_dropped), "before"
                ),
                lambda: _counts(
                    count_itemsets(
                        affected_old_lines.unionByName(new_lines), added_or_dropped
                    ),
                    "after",
                ),
            ],
        )
        freq_delta = col("after") - col("before")
        changes = joined_df.join(
            counts_before.join(counts_after, "items"), "items", "left"
        ).select(
            "items",
            when(old_freq.isNull(), "added")
            .when(new_freq.isNull(), "dropped")
            .otherwise("kept")
            .alias("status"),
            coalesce(old_freq, new_freq - freq_delta).alias("old_freq"),
            coalesce(new_freq, old_freq + freq_delta).alias("new_freq"),
        )
        if self.table.last_batch() == version:
            self.table.replace(version + 1, new_itemsets)
        return changes


def _counts(itemsets: DataFrame, alias: str) -> DataFrame:
    return itemsets.select("items", col("freq").alias(alias))
