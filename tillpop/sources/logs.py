"""Till log sources.

Till files arrive as plain text, one record per line.  They are read with the
text source, never the CSV source: the CSV reader skips blank lines and honours
quotes, and both would change which lines exist and how they split.

The same log is also kept as a table (``shop_log``: file_name, line_no,
arrived_at, line), one row per physical line of each delivery.  A log folder
written by :func:`delivery_files_frame` plus ``DataFrame.write`` holds one text
file per delivery in one folder level, ``delivery=<file name>@<arrival>_<copy>/``,
so readers can prune by file name without opening any file, and listing the
log costs one directory per delivery.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpop.session import listing_by_core

LOG_FOLDER_SCHEMA = "value STRING, delivery STRING"
DELIVERY_SEPARATOR = "@"


def _as_list(paths: str | Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    paths = list(paths)
    if not paths:
        raise ValueError("no input path given")
    return paths


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per physical line of every file under ``paths``.

    Accepts files, folders (read recursively), globs, lists of them and
    compressed files (gzip, bzip2, ...).  Blank lines give ''; lines are kept
    exactly, without their terminator.  Column: ``value``.
    """
    with listing_by_core(spark):
        return (spark.read.option("recursiveFileLookup", "true")
                .text(_as_list(paths)).select("value"))


def load_partitioned(spark: SparkSession, paths: str | Sequence[str],
                     partitions: int, cache: bool = True) -> DataFrame:
    """The lines of ``paths`` spread evenly over exactly ``partitions`` partitions.

    Round-robin repartitioning balances the partitions whatever the file sizes.
    With ``cache`` the result is kept in executor memory (spilling to disk) and
    materialised, so that later queries reuse it without reading the files;
    the caller owns ``unpersist()``.  Rows are unchanged.
    """
    if isinstance(partitions, bool) or not isinstance(partitions, int) or partitions < 1:
        raise ValueError(f"partitions must be an integer of at least 1, got {partitions!r}")
    lines = scan_lines(spark, paths).repartition(partitions)
    if cache:
        lines = lines.cache()
        lines.count()
    return lines


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a log folder laid out by delivery: value, file_name, delivery.

    ``file_name`` comes from the folder name, so filters on it prune whole
    files before any byte is read.
    """
    with listing_by_core(spark):
        lines = spark.read.schema(LOG_FOLDER_SCHEMA).text(folder)
    file_name = F.regexp_extract("delivery", r"^(.*)" + DELIVERY_SEPARATOR + r"[^@]*$", 1)
    return lines.select("value", file_name.alias("file_name"), "delivery")


def _starts_with(path: str) -> str:
    """A regular expression for file names that begin with a match of ``path``."""
    special = {"*": "[^/]*", "?": "[^/]"}
    parts = re.split(r"(\*|\?|\[[^]]+])", path)
    return "^" + "".join(special.get(part, part) if i % 2 else re.escape(part) for i, part in enumerate(parts))


def select_paths(log: DataFrame, paths: str) -> DataFrame:
    """The lines of the files that any of the comma-separated ``paths`` selects, each line once.

    ``log`` has a ``file_name``.  A path selects the files whose name begins with it; ``*`` and ``?``
    stand for characters other than ``/``, ``[1-6]`` for one of these.  A path that selects no
    file is an error, raised before any line is read where the file names are folder names.
    """
    wanted = {path: F.col("file_name").rlike(_starts_with(path)) for path in paths.split(",")}
    found = log.select("file_name").distinct().agg(
        *(F.coalesce(F.bool_or(selects), F.lit(False)) for selects in wanted.values())).first()
    missing = [path for path, any_file in zip(wanted, found) if not any_file]
    if missing:
        raise FileNotFoundError(f"no file matches {', '.join(map(repr, missing))}")
    return log.where(reduce(Column.__or__, wanted.values()))


def read_shop_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``shop_log`` table: file_name, line_no, arrived_at, line."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/shop_log.parquet")


def shop_log_lines(shop_log: DataFrame) -> DataFrame:
    """The lines of the log table as a text-source shaped frame (``value``)."""
    return shop_log.select(F.col("line").alias("value"))


def delivery_files_frame(shop_log: DataFrame) -> DataFrame:
    """Prepare the log table for writing as one text file per landed delivery.

    A delivery is (file_name, arrived_at).  A delivery landed twice has every
    line twice with the same line number; the copies become separate files,
    told apart by a copy number.  The result is partitioned by delivery and
    sorted by line number, so ``write.partitionBy("delivery").text(folder)``
    writes each delivery as one file with its lines in order.  Lines move once.
    Columns: value, delivery.
    """
    # A number in front decides most comparisons of a sort; file names share long beginnings.
    landed = ["_landed", "file_name", "arrived_at"]
    in_order = Window.partitionBy(*landed).orderBy("line_no")
    copy = F.row_number().over(in_order) - F.rank().over(in_order) + 1
    delivery = F.concat(F.col("file_name"), F.lit(DELIVERY_SEPARATOR),
                        F.date_format("arrived_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                        F.lit("_"), F.col("_copy").cast("string"))
    return (shop_log.withColumn("_landed", F.xxhash64("file_name", "arrived_at"))
            .repartition("_landed")
            .withColumn("_copy", copy)
            .select("_landed", "line_no", F.col("line").alias("value"), delivery.alias("delivery"))
            .sortWithinPartitions("_landed", "delivery", "line_no")
            .select("value", "delivery"))
