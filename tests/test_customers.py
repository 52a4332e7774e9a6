"""Baskets, audiences, the catalog and returns, on made-up sales."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillpop.plans.baskets import audience_overlap, bought_together
from tillpop.plans.catalog import usual_descriptions
from tillpop.plans.returns import purchases_net_of_returns

T0 = dt.datetime(2024, 1, 30)


def test_long_invoices_are_paired_in_blocks(spark):
    rng = random.Random(1)
    rows = [(f"i{rng.randrange(12)}", f"p{rng.randrange(40)}", rng.choice([1, 1, 1, 0, -1]), rng.choice([1, 2, 3, None]))
            for _ in range(900)]
    sales = spark.createDataFrame(rows, "transaction_id string, product_id string, quantity int, customer_id long")
    baskets = defaultdict(set)
    for invoice, product, quantity, customer in rows:
        if quantity > 0 and customer:
            baskets[customer, invoice].add(product)
    want = Counter((a, b) for a, b, _ in {(a, b, customer) for (customer, _), items in baskets.items()
                                          for a in items for b in items if a < b})
    for block in (3, 256):
        got = {(r.product_a, r.product_b): r.customers for r in bought_together(sales, block).collect()}
        assert got == want
    assert bought_together(sales.limit(0)).count() == 0


def test_one_long_invoice_is_spread(spark):
    items = spark.range(3000).select(F.lit("i").alias("transaction_id"), F.col("id").cast("string").alias("product_id"),
                                     F.lit(1).alias("quantity"), F.lit(1).cast("long").alias("customer_id"))
    assert bought_together(items).count() == 3000 * 2999 // 2


def test_pairs_of_a_customer_are_not_shuffled(spark):
    items = spark.createDataFrame([("i", p, 1, 1) for p in "abc"],
                                  "transaction_id string, product_id string, quantity int, customer_id long")
    plan = bought_together(items)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "product_a" in line]
    assert moved and not any("customer_id" in line for line in moved)


def test_overlap_of_audiences(spark):
    rng = random.Random(2)
    rows = sorted({(f"p{min(rng.randrange(12), rng.randrange(12))}", rng.randrange(30)) for _ in range(120)})
    audience = defaultdict(set)
    for product, customer in rows:
        audience[product].add(customer)
    best = sorted(audience, key=lambda p: (-len(audience[p]), p))[:4]
    want = {(a, b, len(audience[a] & audience[b]), len(audience[a] - audience[b]), len(audience[b] - audience[a]))
            for a in best for b in audience if a != b}
    pairs = spark.createDataFrame(rows, "product_id string, customer_id long")
    assert set(map(tuple, audience_overlap(pairs, 4).collect())) == want
    assert audience_overlap(pairs.limit(0)).count() == 0


def test_usual_description(spark):
    rows = [("till", "1", "A", "cup"), ("till", "1", "A", "cup"), ("till", "2", "A", "mug"), ("web", "1", "A", "mug"),
            ("till", "3", "B", "b"), ("web", "3", "B", "a"), ("till", "4", "C", ""), ("web", "5", "C", None),
            ("till", "4", "D", ""), ("till", "5", "D", "d")]
    described = spark.createDataFrame(rows, "channel string, invoice string, product_id string, description string")
    assert {tuple(r) for r in usual_descriptions(described).collect()} == {
        ("A", "mug", 2), ("B", "a", 1), ("C", None, 0), ("D", "d", 1)}


def _by_queue(rows):
    """Purchases and returns one by one: every return empties the oldest purchase still held."""
    moments = defaultdict(lambda: [0, 0])
    for customer, product, at, quantity, _ in set(rows):
        if customer is not None:
            moments[customer, product, at][quantity < 0] += abs(quantity)
    queues, found = defaultdict(list), {}
    for (customer, product, at), (bought, back) in sorted(moments.items()):
        if bought:
            found[customer, product, at] = [bought, 0]
            queues[customer, product].append(found[customer, product, at])
        for purchase in queues[customer, product]:
            some = min(back, purchase[0] - purchase[1])
            purchase[1] += some
            back -= some
    return {(*key, bought, back, bought - back) for key, (bought, back) in found.items()}


def test_returns_against_a_queue(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, 4, 5, None]), rng.choice("PQ"), T0 + dt.timedelta(hours=rng.randrange(0, 2400, 12)),
             rng.choice([-9, -3, -2, -1, 0, 1, 2, 3, 5]), rng.randrange(2)) for _ in range(700)]
    lines = spark.createDataFrame(rows + rows[:90], "customer_id long, stock_code string, invoice_ts timestamp, "
                                                    "quantity int, line int")
    got = list(map(tuple, purchases_net_of_returns(lines).collect()))
    assert len(got) == len(set(got)) and set(got) == _by_queue(rows)
    assert any(back for *_, back, _ in got) and purchases_net_of_returns(lines.limit(0)).count() == 0
