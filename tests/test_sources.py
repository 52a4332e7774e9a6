"""Reading till files: layouts, compression, partitioning and caching."""

import gzip
import os

import pytest

from tests.conftest import GOLDEN_LOG
from tillpop.sources import load_partitioned, scan_lines


def _write(path, text, opener=open):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with opener(path, "wt", newline="") as handle:
        handle.write(text)


def _values(df):
    return sorted(r["value"] for r in df.collect())


def test_blank_and_repeated_lines_are_kept(spark, scratch):
    _write(f"{scratch}/a.csv", "x,1\n\n\nx,1\n \n")
    assert _values(scan_lines(spark, scratch)) == ["", "", " ", "x,1", "x,1"]


def test_empty_file(spark, scratch):
    _write(f"{scratch}/empty.csv", "")
    assert scan_lines(spark, scratch).count() == 0


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("final_newline", [True, False])
def test_line_endings(spark, scratch, ending, final_newline):
    text = ending.join(GOLDEN_LOG) + (ending if final_newline else "")
    _write(f"{scratch}/log.csv", text)
    assert _values(scan_lines(spark, f"{scratch}/log.csv")) == sorted(GOLDEN_LOG)


def test_folder_glob_list_and_gzip_agree(spark, scratch):
    _write(f"{scratch}/plain/a/one.csv", "\n".join(GOLDEN_LOG[:7]) + "\n")
    _write(f"{scratch}/plain/b/two.csv", "\n".join(GOLDEN_LOG[7:]) + "\n")
    _write(f"{scratch}/packed/one.csv.gz", "\n".join(GOLDEN_LOG[:7]) + "\n", gzip.open)
    _write(f"{scratch}/packed/two.csv.gz", "\n".join(GOLDEN_LOG[7:]) + "\n", gzip.open)
    expected = sorted(GOLDEN_LOG)
    assert _values(scan_lines(spark, f"{scratch}/plain")) == expected
    assert _values(scan_lines(spark, f"{scratch}/plain/*/*.csv")) == expected
    assert _values(scan_lines(spark, [f"{scratch}/plain/a/one.csv",
                                      f"{scratch}/plain/b/two.csv"])) == expected
    assert _values(scan_lines(spark, f"{scratch}/packed")) == expected


@pytest.mark.parametrize("k", [1, 3, 32])
def test_load_partitioned(spark, scratch, k):
    _write(f"{scratch}/log.csv", "\n".join(GOLDEN_LOG) + "\n")
    lines = load_partitioned(spark, scratch, k)
    try:
        assert lines.rdd.getNumPartitions() == k
        assert lines.is_cached
        assert _values(lines) == sorted(GOLDEN_LOG)
    finally:
        lines.unpersist()


@pytest.mark.parametrize("k", [0, -2])
def test_load_partitioned_rejects_bad_k(spark, scratch, k):
    _write(f"{scratch}/log.csv", "a\n")
    with pytest.raises(ValueError):
        load_partitioned(spark, scratch, k)


def test_log_folder_round_trip(spark, scratch):
    import datetime as dt
    import glob

    from pyspark.sql import functions as F

    from tillpop.sources import delivery_files_frame, read_log_folder

    t0 = dt.datetime(2024, 1, 1, 9, 0, 0)
    # Made-up deliveries: a.csv delivered twice, b.csv landed twice at the same
    # time (identical rows), a blank line and a repeated line.
    rows = [("feeds/d1/a.csv", i + 1, t0, line) for i, line in enumerate(["x,1", "", "x,1"])]
    rows += [("feeds/d1/a.csv", i + 1, t0 + dt.timedelta(days=2), line)
             for i, line in enumerate(["y,2", "y,3"])]
    rows += [("feeds/d2/b@c.csv", i + 1, t0, line) for i, line in enumerate(["z,1", "z,2"])] * 2
    shop = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, "
                                       "line STRING")
    folder = f"{scratch}/log"
    delivery_files_frame(shop).write.partitionBy("delivery").text(folder)
    files = glob.glob(f"{folder}/delivery=*/*.txt")
    assert len(files) == 4
    contents = sorted(open(f).read().splitlines() for f in files)
    assert contents == [["x,1", "", "x,1"], ["y,2", "y,3"], ["z,1", "z,2"], ["z,1", "z,2"]]
    back = read_log_folder(spark, folder)
    assert sorted((r["file_name"], r["value"]) for r in back.collect()) == \
        sorted((f, line) for f, _, _, line in rows)
    pruned = back.where(F.col("file_name").startswith("feeds/d2/"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert pruned.count() == 4


def test_paths_with_patterns_select_files(spark):
    from tillpop.sources import select_paths

    names = ["feeds/2023-01-02/a.csv", "feeds/2023-07-02/a.csv", "feeds/2024-06-01/b.csv", "feeds/2024-06-01/x/b.csv",
             "old/feeds/2023-01-02/a.csv"]
    log = spark.createDataFrame([(name, name) for name in names * 2], "file_name STRING, value STRING")
    chosen = lambda paths: sorted(row.value for row in select_paths(log, paths).collect())
    assert chosen("feeds/2023-0[1-6]-*/,feeds/2024-0[1-6]-*/,feeds/2023-01-02/") == sorted(2 * [names[0], *names[2:4]])
    assert chosen("feeds/*/b.csv") == 2 * [names[2]]
    assert chosen("feeds/2023-0?-02/a.csv") == sorted(2 * names[:2])
    with pytest.raises(FileNotFoundError, match="2025"):
        select_paths(log, "feeds/,feeds/2025-*/")


def test_folders_are_listed_by_few_tasks(spark, scratch):
    from tillpop.sources import read_log_folder

    folders = 5 * spark.sparkContext.defaultParallelism + 40
    for i in range(folders):
        _write(f"{scratch}/delivery=d{i}@1_1/a.txt", f"x,{i}\n")
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    tracker, known = spark.sparkContext.statusTracker(), set()
    try:
        for read in (scan_lines, read_log_folder):
            known = set(tracker.getJobIdsForGroup(None))
            lines = read(spark, scratch)
            jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup(None)) - known]
            tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
            assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
            assert lines.count() == folders
    finally:
        spark.conf.set(key, before)


def test_deliveries_are_prepared_with_one_shuffle(spark):
    import datetime as dt

    from tillpop.sources import delivery_files_frame

    day = dt.datetime(2024, 1, 1)
    rows = [("a.csv", i, day, f"a{i}") for i in (2, 1, 3)] * 2 + [("b.csv", 1, day, "b1"), ("b.csv", 2, day, "b2")]
    shop = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING")
    files = delivery_files_frame(shop)
    assert files._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {}
    for row in files.collect():
        found.setdefault(row.delivery.replace("@2024-01-01T00:00:00.000000", ""), []).append(row.value)
    assert found == {"a.csv_1": ["a1", "a2", "a3"], "a.csv_2": ["a1", "a2", "a3"], "b.csv_1": ["b1", "b2"]}
