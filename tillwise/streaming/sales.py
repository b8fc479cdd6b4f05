"""Streaming sales aggregations over the till feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, when
from pyspark.sql.streaming import DataStreamWriter

from tillwise import schemas
from tillwise.functions.numbers import to_report_amount
from tillwise.functions.times import daypart
from tillwise.operators.cleaning import clean_lines, clean_feed_messages
from tillwise.operators.dedup import deduplicate
from tillwise.scratch import materialize
from tillwise.sources.batch_table import BatchTable
from tillwise.streaming.job import StreamJob

LATENESS_THRESHOLD_HOURS = 48


class ProductFeaturesJob(StreamJob):
    """Maintain each product's distinct invoice count and mean line quantity, writing only the products that changed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.products = BatchTable(
            spark, f"{folder}/products", schemas.PRODUCT_FEATURES, key=["stock_code"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        product_messages = stream.filter(col("stock_code").isNotNull())
        quantities = clean_feed_messages(product_messages, ["stock_code", "quantity"])
        # Streaming does not support countDistinct, so union in deduplicated (product, invoice) pairs and count those.
        invoices = deduplicate(
            clean_lines(product_messages).select("stock_code", "invoice_no").dropna()
        )
        features = (
            quantities.unionByName(invoices, allowMissingColumns=True)
            .groupBy("stock_code")
            .agg(
                count("invoice_no").alias("purchase_frequency"),
                (F.sum("quantity") / count("quantity")).alias("avg_order_quantity"),
            )
        )
        return features.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.products.append(batch_id, batch_df)
        )

    def result(self) -> DataFrame:
        return self.products.read()


class DaypartSalesJob(StreamJob):
    """Aggregate sales by date and daypart, routing late lines to a separate table.

    Lateness compares each line's ``sent_at`` with its ``invoice_ts``. Unlike a watermark, this ignores arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after_hours: int = LATENESS_THRESHOLD_HOURS,
    ):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self.late_lines = BatchTable(
            spark,
            f"{folder}/late_lines",
            f"sent_at timestamp_ntz, {schemas.CLEAN_MESSAGES}",
        )
        self.totals = BatchTable(
            spark,
            f"{folder}/totals",
            "sale_date date, daypart string, n_lines bigint, n_late bigint, amount decimal(38,4)",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return clean_feed_messages(stream).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn("amount", to_report_amount(col("amount")))

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        lines = materialize(lines)
        sold_at = col("invoice_ts")
        is_late = col("sent_at") > sold_at + make_dt_interval(
            hours=lit(self.late_after_hours)
        )
        self.late_lines.append(batch_id, lines.filter(is_late))
        increments = lines.select(
            sold_at.cast("date").alias("sale_date"),
            daypart(sold_at).alias("daypart"),
            (~is_late).cast("bigint").alias("n_lines"),
            is_late.cast("bigint").alias("n_late"),
            when(~is_late, col("total_amount")).alias("amount"),
        )
        # At three rows per day, the table is small enough to rewrite in full on every micro-batch.
        sums = [F.sum(name).alias(name) for name in ("n_lines", "n_late", "amount")]
        totals = (
            self.totals.read(before=batch_id)
            .unionByName(increments)
            .groupBy("sale_date", "daypart")
            .agg(*sums)
        )
        self.totals.replace(batch_id, totals)
