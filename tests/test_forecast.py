"""Forecasts of monthly popularity, on made-up purchases and on the web shop's."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tillpop.plans.forecast import DECAYS, popularity_forecast, web_forecast

SCHEMA = "product_id string, customer_id long, bought_on date"


def _purchases(months=11, seed=4):
    rng = random.Random(seed)
    rows = []
    for _ in range(900):
        month = rng.randrange(months)
        product = rng.choice("ABCDE"[:1 + month]) if rng.random() < 0.9 else None
        rows.append((product, rng.randrange(25), dt.date(2023 + (month + 8) // 12, (month + 8) % 12 + 1, rng.randrange(1, 29))))
    return rows


def _by_month(rows):
    """The same forecasts, worked out month by month in plain Python."""
    customers = defaultdict(set)
    number = lambda day: 12 * day.year + day.month - 1
    for product, customer, day in rows:
        customers[product, number(day)].add(customer)
    start, end = min(m for _, m in customers), max(m for _, m in customers)
    since = {p: min(m for q, m in customers if q == p) for p, _ in customers}
    errors, found = [0.0] * 2 * len(DECAYS), {}
    for month in range(start + 1, end + 2):
        missed = [0.0] * 2 * len(DECAYS)
        for product, first in since.items():
            if first >= month:
                continue
            truth = len(customers.get((product, month), ()))
            guesses = []
            for decay in DECAYS:
                weights = [decay ** (month - 1 - m) for m in range(first, month)]
                counts = [len(customers.get((product, m), ())) for m in range(first, month)]
                guesses.append(sum(w * n for w, n in zip(weights, counts)) / sum(weights))
            guesses += [math.floor(guess + 0.5) for guess in guesses]
            missed = [e + abs(g - truth) for e, g in zip(missed, guesses)]
            if month >= start + 6:
                found[dt.date(month // 12, month % 12 + 1, 1), product] = (
                    guesses[errors.index(min(errors))], truth if month <= end else None)
        errors = [a + b for a, b in zip(errors, missed)]
    return found


def _found(frame):
    rows = frame.collect()
    found = {(r.month, r.product_id): (r.forecast, r.popularity) for r in rows}
    assert len(found) == len(rows)
    return found


def test_against_plain_python(spark):
    rows = _purchases()
    got = _found(popularity_forecast(spark.createDataFrame(rows + rows[:200] + [("A", 1, None)], SCHEMA)))
    want = _by_month(rows)
    assert got.keys() == want.keys() and len(want) > 20
    for key, (forecast, popularity) in want.items():
        assert got[key] == (pytest.approx(forecast), popularity)


def test_later_purchases_change_no_earlier_forecast(spark):
    rows = _purchases()
    cut = dt.date(2024, 5, 1)
    whole = _found(popularity_forecast(spark.createDataFrame(rows, SCHEMA)))
    early = _found(popularity_forecast(spark.createDataFrame([r for r in rows if r[2] < cut], SCHEMA)))
    assert max(month for month, _ in early) == cut
    for key, (forecast, _) in early.items():
        assert whole[key][0] == pytest.approx(forecast)


def test_short_and_empty_histories(spark):
    rows = [("A", 1, dt.date(2024, 1, 5)), ("A", 2, dt.date(2024, 5, 5))]
    assert popularity_forecast(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert popularity_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_beats_repeating_the_last_month(spark, data_dir, folder):
    rows = _found(web_forecast(spark, f"{data_dir}/{folder}"))
    before = lambda month: (month - dt.timedelta(days=1)).replace(day=1)
    scored = [(forecast, truth, rows[before(month), product][1]) for (month, product), (forecast, truth) in rows.items()
              if truth is not None and (before(month), product) in rows]
    assert min(forecast for forecast, _ in rows.values()) >= 0 and len(scored) > 1000
    assert sum(abs(f - t) for f, t, _ in scored) <= 0.9 * sum(abs(b - t) for _, t, b in scored)
