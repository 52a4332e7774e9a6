"""Top-H rankings and ordered listings.

Ranking order is popularity descending, then product id ascending.  Spark
compares strings by their UTF-8 bytes, so '10' < '100' < '9' < 'B2' < 'a1'.

:func:`top_products` takes the top rows from ``orderBy(...).limit(H)``, which
Spark runs as a per-task top-H followed by a merge of at most H rows per task
(no full sort).  Where H rows do not fit into a task, :func:`rank_products`
range-sorts the whole table and numbers it in a distributed way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpop.session import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def ranking_order() -> list[Column]:
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Append ``name`` = 1..n (BIGINT) in ``order``, without a single-partition window.

    The frame is range-partitioned and sorted, each row gets its partition
    index and its index within the partition, and a tiny table of partition
    sizes (one row per partition) gives each partition its starting offset.
    The sorted frame is checkpointed to the shared checkpoint folder first, so
    both uses see the same partitioning even if a task is re-run.
    """
    ordered = checkpointed(df.orderBy(*order)
                           .withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    numbered = (ordered.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, F.col("_offset") + local + 1))
    return numbered.drop("_rid", "_part", "_offset")


def _checked_top(h: int) -> int:
    if isinstance(h, bool) or not isinstance(h, int) or h < 1:
        raise ValueError(f"h must be a positive integer, got {h!r}")
    return h


def top_products(popularity: DataFrame, h: int = 10) -> DataFrame:
    """The ``h`` most popular products: position (1..n), product_id, popularity.

    Lazy, whatever ``h``; every task holds up to ``h`` rows.
    """
    top = (popularity.select("product_id", "popularity")
           .orderBy(*ranking_order()).limit(_checked_top(h)))
    position = F.row_number().over(Window.orderBy(*ranking_order())).cast("int")
    return top.select(position.alias("position"), "product_id", "popularity")


def rank_products(popularity: DataFrame, h: int) -> DataFrame:
    """The same rows as :func:`top_products` for an ``h`` of any size.

    Sorts and numbers all products at once, in the shared checkpoint folder.
    """
    numbered = number_rows(popularity.select("product_id", "popularity"), ranking_order())
    return (numbered.where(F.col("position") <= _checked_top(h))
            .select(F.col("position").cast("int").alias("position"), "product_id", "popularity")
            .orderBy("position"))


def list_products(popularity: DataFrame) -> DataFrame:
    """Every product with its popularity, ascending product id (distributed sort)."""
    return popularity.select("product_id", "popularity").orderBy("product_id")


def top_products_by_country(popularity_by_country: DataFrame, h: int = 10) -> DataFrame:
    """The ``h`` most popular products of every country: country, position, product_id, popularity.

    Filtering ``row_number() <= h`` lets Spark insert a per-task group limit
    before the shuffle, so a country holding most of the rows sends at most
    ``h`` rows per task to the final ranking.
    """
    if isinstance(h, bool) or not isinstance(h, int) or h < 1:
        raise ValueError(f"h must be a positive integer, got {h!r}")
    window = Window.partitionBy("country").orderBy(*ranking_order())
    ranked = popularity_by_country.select(
        "country", "product_id", "popularity",
        F.row_number().over(window).alias("position"))
    return (ranked.where(F.col("position") <= h)
            .select("country", F.col("position").cast("int").alias("position"),
                    "product_id", "popularity"))
