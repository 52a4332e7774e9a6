"""Stored results that follow new and corrected deliveries, on made-up logs."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillpop.plans.corrections import corrected_popularity, merge_corrections
from tillpop.plans.day_ranges import add_daily_summaries, popularity_in_ranges, read_daily_summaries

T0 = dt.datetime(2024, 1, 1, 9)
LOG = "file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING"


def _line(rng, day="2024-01-01"):
    return f"{rng.randrange(9)},P{rng.randrange(5)},d,{rng.choice([1, 1, 2, 0, -1])},{day} 10:00,1,{rng.randrange(6)},Italy"


def test_corrections_equal_a_recount_after_every_merge(spark, scratch):
    rng = random.Random(1)
    deliveries = [[(f"f{rng.randrange(4)}.csv", i, T0 + dt.timedelta(days=day), _line(rng))
                   for i in range(rng.randrange(1, 5))] for day in range(6)]
    # All lines of a delivery belong to one file; the last one takes back everything its file held.
    deliveries = [[(rows[0][0], *row[1:]) for row in rows] for rows in deliveries]
    deliveries.append([(deliveries[0][0][0], 1, T0 + dt.timedelta(days=9), "")])
    assert corrected_popularity(spark, scratch).count() == 0
    merged, totals = [], []
    for some in (deliveries[:1], deliveries[1:4], deliveries[4:5], deliveries[5:6], deliveries[6:], deliveries[:2]):
        rows = [row for delivery in some for row in delivery]
        merged += rows
        for _ in range(2):  # a repeated merge changes nothing
            merge_corrections(spark, scratch, spark.createDataFrame(rows + rows[:1], LOG))
            last = {name: max(at for n, _, at, _ in merged if n == name) for name, *_ in merged}
            fields = [row[3].split(",") for row in merged if row[2] == last[row[0]] and row[3]]
            want = Counter(product for product, _ in {(f[1], f[6]) for f in fields if int(f[3]) > 0})
            assert {r.product_id: r.popularity for r in corrected_popularity(spark, scratch).collect()} == want
        totals.append(sum(want.values()))
    assert any(later < earlier for earlier, later in zip(totals, totals[1:]))


def test_any_range_of_days(spark, scratch):
    rng = random.Random(2)
    days = [dt.date(2024, 2, 25) + dt.timedelta(days=i) for i in range(10)]
    lines = [_line(rng, rng.choice(days)) for _ in range(300)] + ["1,P9,d,1,2024-02-30 10:00,1,7,Italy", "1,P9,d,1,soon,1,7,Italy"]
    log = spark.createDataFrame([(line,) for line in lines], "line STRING")
    ranges = [(days[0], days[-1]), (days[3], days[6]), (days[9], days[9]), (days[0], days[1]), (days[8], days[2])]
    assert popularity_in_ranges(read_daily_summaries(spark, scratch), ranges).count() == 0
    add_daily_summaries(scratch, log.limit(200))
    add_daily_summaries(scratch, log)
    buyers = defaultdict(set)
    for fields in (line.split(",") for line in lines[:-2]):
        for first, last in ranges:
            if int(fields[3]) > 0 and str(first) <= fields[4][:10] <= str(last):
                buyers[first, last, fields[1]].add(fields[6])
    got = popularity_in_ranges(read_daily_summaries(spark, scratch), ranges).collect()
    assert {tuple(r)[:3]: round(r.popularity) for r in got} == {key: len(who) for key, who in buyers.items()}


def test_sketches_stay_close_over_many_days(spark, scratch):
    lines = spark.range(60_000).select(F.format_string(
        "1,P,d,1,2024-01-%02d,1,%d,Italy", F.col("id") % 28 + 1, F.col("id") % 40_000).alias("line"))
    add_daily_summaries(scratch, lines)
    (row,) = popularity_in_ranges(read_daily_summaries(spark, scratch), [(dt.date(2024, 1, 1), dt.date(2024, 1, 28))]).collect()
    assert row.popularity == pytest.approx(40_000, rel=0.05)
