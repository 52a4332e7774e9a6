"""Popularity per delivery day, and how it changed since the delivery day before.

Each merge appends the distinct (day, product, customer) triples of its deliveries to a
store, so days are compared without reading old till files again.  Merging a delivery
twice adds triples that are there already, and reading counts each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpop.functions.dates import utc_date
from tillpop.operators.parse import classify_lines
from tillpop.session import job_dir
from tillpop.sources.logs import read_shop_log
from tillpop.sources.outputs import committed_versions, new_version_path, write_parquet_version

DAILY_SCHEMA = "delivery_day DATE, product_id STRING, customer_id BIGINT"


def merge_daily_pairs(store_base: str, deliveries: DataFrame) -> str:
    """Add the purchases of ``deliveries`` (shop_log rows) under the day, in UTC, on which they arrived."""
    buys = (classify_lines(deliveries, keep=["arrived_at"], value_col="line").where("is_purchase")
            .select(utc_date(F.col("arrived_at")).alias("delivery_day"), "product_id", "customer_id"))
    return write_parquet_version(buys.distinct(), store_base)


def read_daily_pairs(spark: SparkSession, store_base: str) -> DataFrame:
    """Every stored (delivery_day, product_id, customer_id) once."""
    parts = committed_versions(spark, store_base)
    if not parts:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(*parts).distinct()


def popularity_changes(daily_pairs: DataFrame) -> DataFrame:
    """Each product's popularity on a delivery day against the delivery day before.

    Products bought on either day are listed, by the size of the change and then by id.  The
    first day has none before it.  Only counts per day and product, and the list of days, are
    ordered; a product bought by very many customers is counted by all tasks.
    """
    daily = daily_pairs.groupBy("delivery_day", "product_id").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.orderBy("day")
    days = (daily.select(F.col("delivery_day").alias("day")).distinct()
            .select("day", F.lag("day").over(by_day).alias("previous_day"),
                    F.lead("day").over(by_day).alias("next_day")))
    dated = daily.join(days, F.col("delivery_day") == F.col("day"))
    none = F.lit(0).cast("long")
    sides = (dated.where("previous_day is not null")
             .select("delivery_day", "previous_day", "product_id", F.col("n").alias("now"), none.alias("before"))
             .unionByName(dated.where("next_day is not null").select(
                 F.col("next_day").alias("delivery_day"), F.col("delivery_day").alias("previous_day"),
                 "product_id", none.alias("now"), F.col("n").alias("before"))))
    change = F.col("popularity") - F.col("previous_popularity")
    largest = Window.partitionBy("delivery_day").orderBy(F.abs("change").desc(), "product_id")
    return (sides.groupBy("delivery_day", "previous_day", "product_id")
            .agg(F.sum("now").alias("popularity"), F.sum("before").alias("previous_popularity"))
            .withColumn("change", change)
            .select("delivery_day", "previous_day", F.row_number().over(largest).alias("position"),
                    "product_id", "popularity", "previous_popularity", "change"))


def daily_changes(spark: SparkSession, tables_dir: str, store_base: str | None = None) -> DataFrame:
    """Merge the log table of ``tables_dir`` into a store of daily pairs and compare its days."""
    base = store_base or new_version_path(job_dir(spark, "daily_pairs"))
    merge_daily_pairs(base, read_shop_log(spark, tables_dir))
    return popularity_changes(read_daily_pairs(spark, base))
