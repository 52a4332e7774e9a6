"""Popularity that follows corrected till files, down as well as up.

A store sends a file again when it was wrong, and the new delivery replaces the old one.  The
stored pairs of every file tell what the old delivery had added, so a correction takes it back
without any till file being read again.  Every merge writes one version with three kinds of rows:
the deliveries it took in, the pairs each of them holds, and how the number of files that hold a
pair changed.  A pair counts while at least one file holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop.operators.aggregates import popularity
from tillpop.operators.parse import classify_lines
from tillpop.session import checkpointed
from tillpop.sources.outputs import committed_versions, write_parquet_version

_DELIVERY = ["file_name", "arrived_at"]
_PAIR = ["product_id", "customer_id"]
STORE_SCHEMA = ("file_name STRING, arrived_at TIMESTAMP, product_id STRING, customer_id BIGINT, "
                "files BIGINT, kind STRING")


def _stored(spark: SparkSession, store_base: str, kind: str) -> DataFrame:
    versions = committed_versions(spark, store_base)
    rows = spark.read.schema(STORE_SCHEMA).parquet(*versions) if versions else spark.createDataFrame([], STORE_SCHEMA)
    return rows.where(F.col("kind") == kind)


def merge_corrections(spark: SparkSession, store_base: str, deliveries: DataFrame) -> str | None:
    """Take in ``deliveries`` (shop_log rows), each of which replaces earlier ones of its file.

    Of several deliveries of a file only the last counts; those not newer than what the store has
    change nothing, so a merge can be repeated.  Pairs already stored are read only if some file was
    known before.  Returns the new version, or None if there was nothing new.
    """
    known = (_stored(spark, store_base, "delivery").groupBy("file_name")
             .agg(F.max("arrived_at").alias("replaced_at")))
    fresh = checkpointed(deliveries.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
                         .join(known, "file_name", "left")
                         .where("replaced_at IS NULL OR replaced_at < arrived_at"))
    if fresh.isEmpty():
        return None
    added = checkpointed(
        classify_lines(deliveries.join(fresh, _DELIVERY, "left_semi"), keep=_DELIVERY, value_col="line")
        .where("is_purchase").select(*_DELIVERY, *_PAIR).distinct())
    changes = added.select(*_PAIR, F.lit(1).alias("files"))
    replaced = fresh.where("replaced_at IS NOT NULL").select("file_name", F.col("replaced_at").alias("arrived_at"))
    if not replaced.isEmpty():
        gone = _stored(spark, store_base, "pair").join(replaced, _DELIVERY, "left_semi")
        changes = changes.unionByName(gone.select(*_PAIR, F.lit(-1).alias("files")))
    changes = changes.groupBy(*_PAIR).agg(F.sum("files").alias("files")).where("files != 0")
    rows = [(fresh.select(*_DELIVERY), "delivery"), (added, "pair"), (changes, "change")]
    first, *others = (part.withColumn("kind", F.lit(kind)) for part, kind in rows)
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return write_parquet_version(first, store_base)  # every file holds one kind, so reading one skips the others


def corrected_popularity(spark: SparkSession, store_base: str) -> DataFrame:
    """Distinct customers per product over the last delivery of every file."""
    held = (_stored(spark, store_base, "change").groupBy(*_PAIR).agg(F.sum("files").alias("files"))
            .where("files > 0"))
    return popularity(held)
