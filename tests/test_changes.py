"""Popularity changes between delivery days, against values worked out by hand."""

import datetime as dt

from tillpop.plans.changes import merge_daily_pairs, popularity_changes, read_daily_pairs

DAY = [dt.datetime(2024, 1, d, 9) for d in (1, 2, 7)]


def _line(product, customer, quantity=1):
    return f"1,{product},d,{quantity},2024-01-01 10:00,1,{customer},Italy"


def test_changes_between_delivery_days(spark, scratch):
    # Made-up deliveries: P gains a customer, Q stops selling, a return counts for nothing.
    rows = [(DAY[0], _line("P", 1)), (DAY[0], _line("Q", 1)), (DAY[0], _line("Q", 2)),
            (DAY[1], _line("P", 1)), (DAY[1], _line("P", 2)), (DAY[1], _line("P", 2)),
            (DAY[1], _line("R", 1, -1)), (DAY[2], _line("P", 3)), (DAY[2], _line("P", 4))]
    log = spark.createDataFrame(rows, "arrived_at TIMESTAMP, line STRING")
    for _ in range(2):  # a repeated merge changes nothing
        merge_daily_pairs(f"{scratch}/daily", log)
        days = [d.date() for d in DAY]
        found = popularity_changes(read_daily_pairs(spark, f"{scratch}/daily")).collect()
        assert sorted(map(tuple, found)) == [
            (days[1], days[0], 1, "Q", 0, 2, -2), (days[1], days[0], 2, "P", 2, 1, 1),
            (days[2], days[1], 1, "P", 2, 2, 0)]
    assert popularity_changes(read_daily_pairs(spark, f"{scratch}/none")).count() == 0


def test_days_are_those_of_utc(spark, scratch):
    log = spark.createDataFrame([(_line("P", 1),)], "line STRING").selectExpr(
        "timestamp_seconds(86400 * 19723 + 3600) AS arrived_at", "line")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        merge_daily_pairs(f"{scratch}/daily", log)
        assert read_daily_pairs(spark, f"{scratch}/daily").first().delivery_day == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
