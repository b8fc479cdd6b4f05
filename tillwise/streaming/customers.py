"""Streaming customer jobs that combine the till feed with history. Call a job's ``prepare`` before its first start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillwise import schemas
from tillwise.functions.times import timestamp_ntz_literal, elapsed_days
from tillwise.operators.cleaning import clean_feed_messages
from tillwise.operators.customers import (
    LABEL_WINDOW_DAYS,
    RFM_COLUMNS,
    compute_repurchase_labels,
)
from tillwise.operators.joins import with_join_hint
from tillwise.operators.kmeans import SETTLED_SHARE
from tillwise.operators.scaling import RFM_SCALER_SCHEMA, apply_scaler, fit_scaler
from tillwise.operators.segment_reports import segment_centroids
from tillwise.operators.segments import (
    CLUSTER_STATS_SCHEMA,
    assign_segments,
    fit_segments,
    refit_centres,
)
from tillwise.plans.customer_store import CustomerStore
from tillwise.scratch import materialize
from tillwise.sources import storage
from tillwise.sources.batch_table import BatchTable
from tillwise.streaming.job import StreamJob

ALERTS_SCHEMA = "customer_id bigint, last_seen_ts timestamp_ntz, returned_ts timestamp_ntz, days_away bigint, amount double"


class LiveCustomersJob(StreamJob):
    """Upsert each micro-batch into a customer store and standardise features with a scaler fitted on the history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = CustomerStore(spark, f"{folder}/customers")

    def prepare(self, history: DataFrame) -> None:
        """Load the cleaned history and save its feature means and standard deviations. Existing output is kept."""
        self.store.load_history(history)
        if not storage.is_write_complete(self.spark, f"{self.folder}/scale"):
            storage.write_parquet(
                fit_scaler(self.store.features()), f"{self.folder}/scale"
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        storage.require_write_complete(self.spark, f"{self.folder}/scale")
        return stream.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        """Return all customers with their current raw and standardised features."""
        scaler = storage.read_parquet(
            self.spark, f"{self.folder}/scale", RFM_SCALER_SCHEMA
        ).first()
        return apply_scaler(self.store.features(), scaler)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch_df)


class CustomerSegmentsJob(LiveCustomersJob):
    """Assign each customer with a purchase in the feed to a segment, using fixed centroids."""

    def __init__(self, spark: SparkSession, folder: str, centroids: DataFrame):
        super().__init__(spark, folder)
        self.centres = centroids

    def result(self) -> DataFrame:
        """Assign segments at read time, because a newer sale by any customer changes every customer's recency."""
        active_customers = super().result().filter(col("feed_lines") > 0)
        return assign_segments(active_customers, self.centres).select(
            "customer_id", *RFM_COLUMNS, "cluster_id", "segment"
        )


class SegmentRefitJob(LiveCustomersJob):
    """Refit the three segments on all customers after every micro-batch.

    Each refit warm-starts from the previous centroids, so it converges quickly and cluster IDs and names stay stable.
    Use ``centres.read(before=n)`` to read the centroids from before batch ``n`` and track their drift.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.centres = BatchTable(
            spark,
            f"{folder}/centres",
            f"cluster_id bigint, segment string, {CLUSTER_STATS_SCHEMA}",
        )

    def prepare(self, history: DataFrame) -> None:
        """Prepare the store and scaler, then fit the initial centroids on the history only."""
        super().prepare(history)
        if not storage.is_write_complete(self.spark, f"{self.folder}/first_centres"):
            initial_centroids = segment_centroids(fit_segments(self.store.features()))
            storage.write_parquet(initial_centroids, f"{self.folder}/first_centres")

    def result(self) -> DataFrame:
        """Return each customer's current RFM features, segment and distance to the segment's latest centroid."""
        segments = assign_segments(super().result(), self._centres_before(None))
        return segments.select(
            "customer_id", *RFM_COLUMNS, "cluster_id", "segment", "distance"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._update(batch_df, batch_id)
        self.centres.replace(
            batch_id,
            refit_centres(
                super().result(), self._centres_before(batch_id), SETTLED_SHARE
            ),
        )

    def _centres_before(self, batch_id: int | None) -> DataFrame:
        centroids = self.centres.read(before=batch_id)
        if centroids.isEmpty():
            return storage.read_parquet(
                self.spark, f"{self.folder}/first_centres", schemas.SEGMENT_CENTRES
            )
        return centroids


class WinbackAlertsJob(StreamJob):
    """Maintain one alert per lapsed customer who buys again, updating it as new or out-of-order lines arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = BatchTable(
            spark, f"{folder}/alerts", ALERTS_SCHEMA, key=["customer_id"]
        )

    def prepare(
        self, history: DataFrame, lapsed_after_days: int = LABEL_WINDOW_DAYS
    ) -> None:
        """Save the cleaned history's end timestamp and the customers who had lapsed by then. Existing output is kept."""
        if not storage.is_write_complete(self.spark, f"{self.folder}/history_end"):
            customers = compute_repurchase_labels(history, lapsed_after_days)
            lapsed = customers.filter(col("label") == 0).select(
                "customer_id", "last_purchase_ts"
            )
            storage.write_parquet(lapsed, f"{self.folder}/lapsed")
            storage.write_parquet(
                customers.agg(F.max("last_purchase_ts").alias("ts")),
                f"{self.folder}/history_end",
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        history_end = (
            storage.read_parquet(
                self.spark, f"{self.folder}/history_end", "ts timestamp_ntz"
            )
            .first()
            .ts
        )
        # Aggregate to one row per customer before the join, so high-volume customers cannot skew it.
        purchases = (
            clean_feed_messages(stream, ["customer_id", "invoice_ts", "total_amount"])
            .filter(col("invoice_ts") > timestamp_ntz_literal(history_end))
            .groupBy("customer_id")
            .agg(
                F.min("invoice_ts").alias("returned_ts"),
                F.sum("total_amount").alias("amount"),
            )
        )
        return purchases.writeStream.outputMode("update").foreachBatch(self._alert)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alert(self, purchases: DataFrame, batch_id: int) -> None:
        schema = "customer_id bigint, last_purchase_ts timestamp_ntz"
        lapsed = storage.read_parquet(self.spark, f"{self.folder}/lapsed", schema)
        alerts = lapsed.join(
            with_join_hint(materialize(purchases)), "customer_id"
        ).select(
            "customer_id",
            col("last_purchase_ts").alias("last_seen_ts"),
            "returned_ts",
            elapsed_days(col("last_purchase_ts"), col("returned_ts")).alias(
                "days_away"
            ),
            col("amount").cast("double"),
        )
        self.alerts.append(batch_id, alerts)
