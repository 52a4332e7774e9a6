"""Popularity, rankings and their laws on small logs built by the tests."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillpop import operators as ops
from tillpop.operators import ranking


def _popularity(lines, country):
    return ops.popularity(ops.distinct_pairs(ops.purchases(ops.parse_transactions(lines), country)))


EXPECTED = {
    "all": {"10": 3, "100": 1, "9": 2, "B2": 2, "a1": 1},
    "Italy": {"10": 2, "9": 1, "B2": 1},
    "France": {"10": 2, "B2": 1},
    "United Kingdom": {"9": 1},
    "italy": {"a1": 1},
    "ALL": {},
}


@pytest.mark.parametrize("country", sorted(EXPECTED))
def test_golden_popularity(golden_lines, country):
    got = {r["product_id"]: r["popularity"] for r in _popularity(golden_lines, country).collect()}
    assert got == EXPECTED[country]
    pairs = ops.pair_count(ops.distinct_pairs(
        ops.purchases(ops.parse_transactions(golden_lines), country))).first()["pair_count"]
    assert pairs == sum(EXPECTED[country].values())


def test_row_count_counts_every_line(spark, golden_lines):
    lines = golden_lines.unionByName(spark.createDataFrame([("",), ("junk",)], "value STRING"))
    assert ops.row_count(lines).first()["row_count"] == 16


def test_listing_is_in_byte_order(golden_lines):
    listing = [r["product_id"] for r in ops.list_products(_popularity(golden_lines, "all")).collect()]
    assert listing == ["10", "100", "9", "B2", "a1"]


def test_top_breaks_ties_by_product_id(golden_lines):
    top = ops.top_products(_popularity(golden_lines, "all"), 3).collect()
    assert [(r["position"], r["product_id"], r["popularity"]) for r in top] == [
        (1, "10", 3), (2, "9", 2), (3, "B2", 2)]
    assert len(ops.top_products(_popularity(golden_lines, "all"), 50).collect()) == 5


def test_top_rejects_non_positive_h(golden_lines):
    with pytest.raises(ValueError):
        ops.top_products(_popularity(golden_lines, "all"), 0)


pair_lists = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", "P1", "10", "9", "", "x-1"]),
              st.integers(min_value=-3, max_value=40)),
    min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=pair_lists, groups=st.integers(min_value=1, max_value=9))
def test_two_phase_equals_direct(spark, pairs, groups):
    df = spark.createDataFrame(pairs, "product_id STRING, customer_id BIGINT")
    distinct = ops.distinct_pairs(df)
    direct = sorted(map(tuple, ops.popularity(distinct).collect()))
    phased = sorted(map(tuple, ops.popularity_two_phase(distinct, groups).collect()))
    assert direct == phased
    brute = {}
    for product, customer in set(pairs):
        brute[product] = brute.get(product, 0) + 1
    assert dict(direct) == brute


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=pair_lists, h=st.integers(min_value=1, max_value=8))
def test_top_h_is_prefix_of_top_h_plus_one(spark, pairs, h):
    pop = ops.popularity(ops.distinct_pairs(
        spark.createDataFrame(pairs, "product_id STRING, customer_id BIGINT")))
    small = [tuple(r) for r in ops.top_products(pop, h).collect()]
    large = [tuple(r) for r in ops.top_products(pop, h + 1).collect()]
    assert large[:len(small)] == small


def test_top_and_distributed_ranking_agree(spark):
    # Made-up popularity table with many ties, numbered through the sorted path.
    rows = [(f"p{i:03d}", (i * 7) % 5 + 1) for i in range(300)]
    pop = spark.createDataFrame(rows, "product_id STRING, popularity BIGINT").repartition(7)
    expected = sorted(rows, key=lambda r: (-r[1], r[0].encode()))
    for top in (ops.top_products, ranking.rank_products):
        got = [(r["product_id"], r["popularity"]) for r in top(pop, 250).collect()]
        assert got == expected[:250]
    numbered = ops.number_rows(pop, ranking.ranking_order()).collect()
    assert sorted(r["position"] for r in numbered) == list(range(1, 301))
    by_position = sorted(numbered, key=lambda r: r["position"])
    assert [(r["product_id"], r["popularity"]) for r in by_position] == expected


def test_by_country_and_law_against_single_country(golden_lines):
    tx = ops.parse_transactions(golden_lines)
    by_country = ops.popularity_by_country(ops.country_purchases(tx)).collect()
    for country in ["Italy", "France", "italy", "United Kingdom"]:
        got = {r["product_id"]: r["popularity"] for r in by_country if r["country"] == country}
        assert got == EXPECTED[country]
    tops = ops.top_products_by_country(ops.popularity_by_country(ops.country_purchases(tx)), 1)
    assert {(r["country"], r["product_id"]) for r in tops.collect()} == {
        ("Italy", "10"), ("France", "10"), ("United Kingdom", "9"), ("italy", "a1"),
        ("all", "100")}
    counts = {r["country"]: r["pair_count"]
              for r in ops.pair_count_by_country(ops.country_purchases(tx)).collect()}
    assert counts == {"Italy": 4, "France": 3, "United Kingdom": 1, "italy": 1, "all": 1}


def test_duplicating_rows_changes_only_row_count(golden_lines):
    doubled = golden_lines.unionByName(golden_lines)
    assert sorted(map(tuple, _popularity(doubled, "all").collect())) == \
        sorted(map(tuple, _popularity(golden_lines, "all").collect()))
    assert ops.row_count(doubled).first()[0] == 2 * len(golden_lines.collect())


def test_approximate_counts_on_small_groups(spark):
    # Made-up purchases: exact small groups and one larger group.
    rows = [("a", c) for c in range(3)] + [("b", c) for c in range(2000)]
    buys = spark.createDataFrame(rows + rows, "product_id STRING, customer_id BIGINT")
    est = {r["product_id"]: r["popularity"] for r in ops.popularity_approx(buys).collect()}
    assert est["a"] == 3
    assert abs(est["b"] - 2000) <= 0.05 * 2000
    total = ops.pair_count_approx(buys).first()["pair_count"]
    assert abs(total - 2003) <= 0.02 * 2003


def test_monthly_popularity_and_customer_reach(spark):
    # Made-up lines: one customer in two months, a malformed invoice time.
    lines = spark.createDataFrame([
        ("1,P,d,1,2024-01-05 10:00,1,7,Italy",), ("2,P,d,1,2024-01-20 11:00,1,7,Italy",),
        ("3,P,d,1,2024-02-01 09:00,1,7,Italy",), ("4,P,d,1,2024-02-03 09:00,1,8,Italy",),
        ("5,Q,d,1,yesterday,1,8,Italy",), ("6,Q,d,-1,2024-02-03 09:00,1,9,Italy",),
    ], "value STRING")
    tx = ops.parse_transactions(lines)
    monthly = set(map(tuple, ops.popularity_by_month(tx).collect()))
    assert monthly == {("2024-01", "P", 1), ("2024-02", "P", 2), (None, "Q", 1)}
    loyal = set(map(tuple, ops.repeat_customers(tx).collect()))
    assert loyal == {("P", 2, 1), ("Q", 1, 0)}
    reach = dict(map(tuple, ops.customer_reach(ops.distinct_pairs(ops.purchases(tx))).collect()))
    assert reach == {7: 1, 8: 2}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["p", "q", "R"]), st.integers(-2, 3),
                               st.integers(1, 6), st.sampled_from(["Italy", "France", " Italy"])),
                     max_size=40))
def test_country_popularity_never_exceeds_all(spark, rows):
    lines = spark.createDataFrame(
        [(f"1,{p},d,{q},t,u,{c},{country}",) for p, q, c, country in rows], "value STRING")
    everywhere = dict(map(tuple, _popularity(lines, "all").collect()))
    for country in ["Italy", "France", " Italy"]:
        for product, value in _popularity(lines, country).collect():
            assert value <= everywhere[product]
