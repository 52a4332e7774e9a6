"""Products on the rise from week to week, while web shop sales keep arriving.

A stream counts every customer once per product and week.  It remembers who bought what only for
weeks that can still change: purchases received three weeks or more after their week began are late
and go to a table of their own.  Older weeks live on as one number per product.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpop.functions.dates import DAY_SECONDS, utc_monday
from tillpop.sources.outputs import committed_versions, new_version_path
from tillpop.streaming.popularity import run_query

#: A week takes purchases for so long after it began.
OPEN_DAYS = 21
TOP_H = 10
_WEEK = timedelta(days=7)


def _purchases(stream: DataFrame, late: bool) -> DataFrame:
    """Purchases with the Monday of their week, either late or in time."""
    monday = utc_monday(F.col("invoice_ts"))
    closes = F.timestamp_seconds((monday + OPEN_DAYS).cast("long") * DAY_SECONDS)
    in_time = F.col("received_at") < closes
    return (stream.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
            .where(~in_time if late else in_time)
            .withColumn("week", F.timestamp_seconds(monday.cast("long") * DAY_SECONDS))
            .withColumnRenamed("stock_code", "product_id"))


def run_weekly_popularity_stream(stream: DataFrame, checkpoint: str, out_base: str, trigger_once: bool = True,
                                 state_partitions: int | None = None) -> StreamingQuery:
    """Count new customers per week and product of web shop rows that arrive in ``received_at`` order.

    Each batch writes the customers it added, marked with the batch.  A batch repeated after a stop is
    written again and read once.  The state of a week is dropped when no purchase can reach it any more.
    """
    first_time = (_purchases(stream, late=False).select("week", "product_id", "customer_id")
                  .withWatermark("week", f"{OPEN_DAYS} days")
                  .dropDuplicates(["week", "product_id", "customer_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = new_version_path(out_base)
        (batch.groupBy("week", "product_id").agg(F.count(F.lit(1)).alias("customers"))
         .select(F.lit(batch_id).cast("long").alias("batch"), F.lit(path.rsplit("/", 1)[-1]).alias("attempt"),
                 "week", "product_id", "customers")
         .write.parquet(path))

    writer = first_time.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run_query(stream.sparkSession, writer, trigger_once, state_partitions)


def run_late_purchase_stream(stream: DataFrame, checkpoint: str, path: str,
                             trigger_once: bool = True) -> StreamingQuery:
    """Append purchases that came too late for their week to a Parquet folder, each exactly once."""
    writer = (_purchases(stream, late=True).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return run_query(stream.sparkSession, writer, trigger_once)


def read_weekly_popularity(spark: SparkSession, out_base: str) -> DataFrame:
    """(week, product_id, popularity) counted so far, open weeks included."""
    schema = "batch BIGINT, attempt STRING, week TIMESTAMP, product_id STRING, customers BIGINT"
    parts = committed_versions(spark, out_base)
    added = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    last = added.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return (added.join(last, ["batch", "attempt"], "left_semi")
            .groupBy("week", "product_id").agg(F.sum("customers").alias("popularity")))


def trending_products(weekly: DataFrame, h: int = TOP_H) -> DataFrame:
    """The ``h`` products of each week whose popularity rose most since the week before.

    Columns: week_start, position, product_id, popularity, previous_popularity, rise.
    """
    none = F.lit(0).cast("long")
    sides = (weekly.select("week", "product_id", "popularity", none.alias("previous_popularity"))
             .unionByName(weekly.select((F.col("week") + F.lit(_WEEK)).alias("week"), "product_id",
                                        none.alias("popularity"), F.col("popularity").alias("previous_popularity"))))
    most = Window.partitionBy("week").orderBy(F.col("rise").desc(), "product_id")
    return (sides.groupBy("week", "product_id")
            .agg(F.sum("popularity").alias("popularity"), F.sum("previous_popularity").alias("previous_popularity"))
            .withColumn("rise", F.col("popularity") - F.col("previous_popularity")).where("rise > 0")
            .withColumn("position", F.row_number().over(most)).where(F.col("position") <= h)
            .select(F.date_from_unix_date(F.floor(F.unix_seconds("week") / DAY_SECONDS).cast("int")).alias("week_start"),
                    "position", "product_id", "popularity", "previous_popularity", "rise"))
