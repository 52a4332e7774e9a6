"""Popularity over any range of days, from one small summary per day and product.

A summary is a mergeable sketch of the customers who bought the product that day.  A customer who
came on several days still counts once when summaries are united, so every range is answered
without the log.  New files only add summaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop.functions.dates import leading_date
from tillpop.operators.aggregates import PER_GROUP_SKETCH_LG_K
from tillpop.operators.parse import classify_lines
from tillpop.session import job_dir
from tillpop.sources.logs import read_shop_log
from tillpop.sources.outputs import committed_versions, new_version_path, write_parquet_version

SUMMARY_SCHEMA = "day DATE, product_id STRING, customers BINARY"
#: Days of the ranges that the job reports, each up to the latest purchase.
RANGE_DAYS = (7, 30, 90, 365)


def add_daily_summaries(summary_base: str, deliveries: DataFrame) -> str:
    """Summarise the purchases of ``deliveries`` (shop_log rows) by the day of their invoice.

    Purchases without a valid date are left out.  Adding a delivery twice changes no estimate.
    """
    buys = (classify_lines(deliveries, value_col="line").where("is_purchase")
            .select(leading_date(F.col("invoice_date")).alias("day"), "product_id", "customer_id")
            .where("day IS NOT NULL"))
    summaries = (buys.groupBy("day", "product_id")
                 .agg(F.hll_sketch_agg("customer_id", PER_GROUP_SKETCH_LG_K).alias("customers")))
    return write_parquet_version(summaries.sortWithinPartitions("day"), summary_base)


def read_daily_summaries(spark: SparkSession, summary_base: str) -> DataFrame:
    parts = committed_versions(spark, summary_base)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], SUMMARY_SCHEMA)


def popularity_in_ranges(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """(first_day, last_day, product_id, popularity) for every range, both days included.

    Popularity is estimated with a standard error of 0.8%; which products are listed is exact.
    """
    if not ranges:
        return summaries.sparkSession.createDataFrame(
            [], "first_day DATE, last_day DATE, product_id STRING, popularity DOUBLE")
    asked = F.array(*(F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day"))
                      for first, last in ranges))
    within = F.filter(asked, lambda days: F.col("day").between(days["first_day"], days["last_day"]))
    outer = F.col("day").between(min(first for first, _ in ranges), max(last for _, last in ranges))
    return (summaries.where(outer).select("product_id", "customers", F.inline(within))
            .groupBy("first_day", "last_day", "product_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("popularity")))


def recent_popularity(spark: SparkSession, tables_dir: str, summary_base: str | None = None) -> DataFrame:
    """Summarise the log table of ``tables_dir``, then report the last week, month, quarter and year."""
    base = summary_base or new_version_path(job_dir(spark, "daily_summaries"))
    add_daily_summaries(base, read_shop_log(spark, tables_dir))
    summaries = read_daily_summaries(spark, base)
    last = summaries.agg(F.max("day")).first()[0]
    ranges = [(last - dt.timedelta(days=days - 1), last) for days in RANGE_DAYS] if last else []
    return popularity_in_ranges(summaries, ranges)
