"""The command-line report job."""

import os

import pytest

from tests.conftest import GOLDEN_LOG
from tillpop.cli import UsageError, main, parse_request


@pytest.mark.parametrize("args,message", [
    ([], "usage"), (["4", "10", "all"], "usage"), (["0", "1", "all", "p"], "bad_partitions"),
    ([" 4", "1", "all", "p"], "bad_partitions"), (["4", "1e3", "all", "p"], "bad_top"),
    (["4", "2147483648", "all", "p"], "bad_top"),
])
def test_bad_requests(args, message):
    with pytest.raises(UsageError, match=message):
        parse_request(args)


def test_request_values():
    assert parse_request(["+4", "-1", " France", "feeds/"]) == (4, -1, " France", "feeds/")


def test_main_prints_report(spark, scratch, capsys):
    os.makedirs(f"{scratch}/log")
    with open(f"{scratch}/log/a.csv", "w") as handle:
        handle.write("\n".join(GOLDEN_LOG) + "\n")
    code = main(["3", "2", "all", f"{scratch}/log", "--out", f"{scratch}/out"], spark=spark)
    assert code == 0
    assert capsys.readouterr().out.splitlines() == [
        "Number of rows = 14", "Product-Customer Pairs = 9",
        "Top 2 Products and their Popularities",
        "Product: 10 Popularity: 3;", "Product: 9 Popularity: 2;"]
    assert main(["3", "2", "all"], spark=spark) == 2


def test_main_prints_long_reports_whole_and_reads_several_paths(spark, scratch, capsys):
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.csv", "w") as handle:
            handle.writelines(f"1,{name}{i:03d},d,1,2024-01-01,1,7,Italy\n" for i in range(50))
    code = main(["2", "100", "all", f"{scratch}/a.csv,{scratch}/b.csv", "--out", f"{scratch}/out"], spark=spark)
    printed = capsys.readouterr().out.splitlines()
    assert code == 0 and len(printed) == 103 and printed[0] == "Number of rows = 100"
