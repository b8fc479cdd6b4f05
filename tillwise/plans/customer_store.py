"""Persisted customer totals, updated incrementally without reprocessing historical lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillwise.operators.cleaning import clean_feed_messages
from tillwise.operators.customers import (
    LINE_COUNT_COLUMNS,
    line_count_exprs,
    with_features,
)
from tillwise.operators.joins import with_join_hint
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources.batch_table import BatchTable
from tillwise.sources.buckets import build_key_range_filter
from tillwise.sources.storage import MissingInputError

TOTALS_SCHEMA = (
    "customer_id bigint, last_purchase_ts timestamp_ntz, frequency bigint, spend decimal(38,4), "
    "morning_lines bigint, night_lines bigint, total_lines bigint, feed_lines bigint"
)
PURCHASES_SCHEMA = "customer_id bigint, invoice_no string"
ADDITIVE_COLUMNS = ("frequency", "spend", *LINE_COUNT_COLUMNS, "feed_lines")
PURCHASE_KEY = ["customer_id", "invoice_no"]


class CustomerStore:
    """Per-customer totals, with two key-only deduplication ledgers of the messages and invoices already counted.

    An upsert writes the ledgers first and the totals last, and reads the ledgers only up to the last committed batch
    of totals. This makes upserts atomic and idempotent. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.totals = BatchTable(
            spark,
            f"{folder}/totals",
            TOTALS_SCHEMA,
            key=["customer_id"],
            sorted_by="customer_id",
        )
        self.purchases = BatchTable(
            spark, f"{folder}/purchases", PURCHASES_SCHEMA, sorted_by="invoice_no"
        )
        self.messages = BatchTable(
            spark, f"{folder}/messages", "message_id bigint", sorted_by="message_id"
        )

    def has_history(self) -> bool:
        """Return whether the store has been initialized."""
        return self.totals.last_batch() is not None

    def load_history(self, clean_df: DataFrame) -> None:
        """Initialize the store from clean historical lines. Does nothing if it is already initialized."""
        if not self.has_history():
            purchases = materialize(
                _aggregate_purchases(clean_df).withColumn(
                    "is_new", col("invoice_no").isNotNull()
                )
            )
            self.purchases.replace(0, purchases.filter("is_new").select(*PURCHASE_KEY))
            self.totals.replace(
                0, _merge_totals(_to_totals_delta(purchases, from_feed=False))
            )

    def upsert(self, feed: DataFrame) -> None:
        """Merge raw feed rows into the customer totals, ignoring messages that were already processed."""
        if not self.has_history():
            raise MissingInputError(f"{self.folder} holds no history to update")
        batch_id = self.totals.last_batch() + 1
        new_lines = _flag_new_rows(
            clean_feed_messages(feed), self.messages.read(before=batch_id), "message_id"
        ).filter("is_new")
        if new_lines.isEmpty():
            return
        purchases = _flag_new_rows(
            _aggregate_purchases(new_lines),
            self.purchases.read(before=batch_id),
            "invoice_no",
        )
        deltas, _, _ = run_concurrently(
            self.spark,
            [
                lambda: materialize(
                    _merge_totals(_to_totals_delta(purchases, from_feed=True))
                ),
                lambda: self.messages.append(batch_id, new_lines.select("message_id")),
                lambda: self.purchases.append(
                    batch_id, purchases.filter("is_new").select(*PURCHASE_KEY)
                ),
            ],
        )
        pruned_totals = self.totals.read(
            where=build_key_range_filter(deltas, "customer_id")
        )
        existing_totals = pruned_totals.join(
            with_join_hint(deltas.select("customer_id")), "customer_id", "left_semi"
        )
        self.totals.append(batch_id, _merge_totals(existing_totals.unionByName(deltas)))

    def features(self) -> DataFrame:
        """Return each customer's current totals and features, and the ``source`` of their lines.

        A newer sale changes recency for all customers, so recency is computed at read time instead of being stored.
        """
        feed_lines = col("feed_lines")
        source = (
            when(feed_lines == 0, "history")
            .when(feed_lines == col("total_lines"), "feed")
            .otherwise("both")
        )
        return with_features(self.totals.read()).withColumn("source", source)


def _flag_new_rows(df: DataFrame, ledger: DataFrame, id_col: str) -> DataFrame:
    """Add ``is_new``, which is true for rows that have a non-null ``id_col`` and are not yet in the ledger.

    ``df`` must be unique on the ledger's columns. Only ledger buckets that overlap the batch are read, and they are
    filtered to the batch's keys before any shuffle.
    """
    df, join_keys = materialize(df), ledger.columns
    pruned_ledger = ledger.filter(build_key_range_filter(df, id_col))
    seen_keys = pruned_ledger.join(
        with_join_hint(df.select(*join_keys)), join_keys, "left_semi"
    ).withColumn("is_new", lit(False))
    flagged_df = df.join(seen_keys.hint("merge"), join_keys, "left")
    return materialize(
        flagged_df.withColumn("is_new", coalesce("is_new", col(id_col).isNotNull()))
    )


def _aggregate_purchases(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy(*PURCHASE_KEY).agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.sum("total_amount").alias("spend"),
        *line_count_exprs(),
    )


def _to_totals_delta(purchases: DataFrame, from_feed: bool) -> DataFrame:
    return purchases.withColumns(
        {
            "frequency": col("is_new").cast("bigint"),
            "feed_lines": col("total_lines") * int(from_feed),
        }
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.max("last_purchase_ts").alias("last_purchase_ts"),
        *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
    )
