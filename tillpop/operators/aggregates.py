"""Counts and popularity aggregations.

Popularity is computed in two explicit steps: distinct (product, customer)
pairs, shuffled on both columns, then a count per product with map-side
partial aggregation.  A single ``countDistinct`` grouped by product would
shuffle every distinct customer of a product to one task, which a product
bought by a large share of all customers turns into a straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpop.operators.parse import classify_lines

# Sketch sizes (log2 of the register count) of the approximate counts.
# 2^14 registers give a standard error of about 0.8%; 2^18 about 0.2%.
PER_GROUP_SKETCH_LG_K = 14
SINGLE_COUNT_SKETCH_LG_K = 18


def row_count(lines: DataFrame) -> DataFrame:
    """One row: ``row_count`` = number of lines, whatever their content."""
    return lines.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_pairs(purchases: DataFrame) -> DataFrame:
    """One row per distinct (product_id, customer_id)."""
    return purchases.select("product_id", "customer_id").distinct()


def pair_count(pairs: DataFrame) -> DataFrame:
    """One row: ``pair_count`` = number of distinct pairs in ``pairs``."""
    return pairs.agg(F.count(F.lit(1)).alias("pair_count"))


def popularity(pairs: DataFrame) -> DataFrame:
    """Distinct customers per product, from distinct pairs."""
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))


def popularity_two_phase(pairs: DataFrame, groups: int = 8) -> DataFrame:
    """Popularity as partial counts within disjoint groups of pairs, then summed.

    Pairs are split into ``groups`` disjoint groups by a hash of the customer,
    counted per (group, product) and the partial counts summed per product.
    Because pairs are distinct, the sum equals :func:`popularity` for any
    number of groups.  The first shuffle is keyed by (group, product), so even
    a product bought by most customers is spread over ``groups`` tasks.
    """
    if groups < 1:
        raise ValueError("groups must be at least 1")
    group = F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int")
    partial = (pairs.select(group.alias("group"), "product_id")
               .groupBy("group", "product_id")
               .agg(F.count(F.lit(1)).alias("partial_count")))
    return (partial.groupBy("product_id")
            .agg(F.sum("partial_count").cast("bigint").alias("popularity")))


def country_purchases(transactions: DataFrame) -> DataFrame:
    """(country, product_id, customer_id) of every purchase in any country."""
    return (transactions
            .where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
            .select("country", "product_id", "customer_id"))


def popularity_by_country(country_purchases: DataFrame) -> DataFrame:
    """Distinct customers per (country, product) in one job for all countries."""
    triples = country_purchases.select("country", "product_id", "customer_id").distinct()
    return (triples.groupBy("country", "product_id")
            .agg(F.count(F.lit(1)).alias("popularity")))


def pair_count_by_country(country_purchases: DataFrame) -> DataFrame:
    """Distinct (product, customer) pairs per country."""
    triples = country_purchases.select("country", "product_id", "customer_id").distinct()
    return triples.groupBy("country").agg(F.count(F.lit(1)).alias("pair_count"))


def _estimate(column: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def popularity_approx(purchases: DataFrame, lg_k: int = PER_GROUP_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per product from HyperLogLog sketches.

    No distinct-pair shuffle: each task builds one mergeable sketch per
    product and only sketches are shuffled.  Sketches stay in exact list mode
    for small products, so their memory follows the data.
    """
    return purchases.groupBy("product_id").agg(_estimate("customer_id", lg_k).alias("popularity"))


def popularity_by_country_approx(country_purchases: DataFrame,
                                 lg_k: int = PER_GROUP_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per (country, product)."""
    return (country_purchases.groupBy("country", "product_id")
            .agg(_estimate("customer_id", lg_k).alias("popularity")))


def pair_count_approx(purchases: DataFrame, lg_k: int = SINGLE_COUNT_SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct (product, customer) pairs.

    Each pair is reduced to a 64-bit hash before sketching; at any realistic
    pair count, hash collisions are far below the sketch's own error.
    """
    keyed = purchases.select(F.xxhash64("product_id", "customer_id").alias("pair_hash"))
    return keyed.agg(_estimate("pair_hash", lg_k).alias("pair_count"))


def row_count_by_file(shop_log: DataFrame) -> DataFrame:
    """Lines per delivery (file_name, arrived_at); a delivery landed twice counts double."""
    return (shop_log.groupBy("file_name", "arrived_at")
            .agg(F.count(F.lit(1)).alias("lines")))


def rejected_counts(shop_log: DataFrame, country: str = "all") -> DataFrame:
    """Rejected lines per delivery and reason; deliveries without any are absent."""
    classified = classify_lines(shop_log, country, keep=("file_name", "arrived_at"),
                                value_col="line")
    return (classified.where(F.col("reason").isNotNull())
            .groupBy("file_name", "arrived_at", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


# Calendar month at the start of the invoice time field, e.g. '2023-01' of
# '2023-01-04 10:36'.
INVOICE_MONTH_PATTERN = r"^([0-9]{4}-[0-9]{2})-[0-9]{2}"


def popularity_by_month(transactions: DataFrame) -> DataFrame:
    """Distinct customers per (invoice month, product), for popularity trends.

    The month is read from the start of the invoice time field; purchases
    whose invoice time has no recognisable date count under a NULL month.  Distinct (month, product, customer) triples
    are shuffled on all three columns, then counted with partial aggregation.
    """
    month = F.nullif(F.regexp_extract("invoice_date", INVOICE_MONTH_PATTERN, 1), F.lit(""))
    triples = (transactions
               .where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
               .select(month.alias("month"), "product_id", "customer_id")
               .distinct())
    return triples.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("popularity"))


def customer_reach(pairs: DataFrame) -> DataFrame:
    """Distinct products bought per customer: the mirror image of popularity.

    A wholesaler buying most of the range shows up at the top.  The count
    per customer is partially aggregated on every task before its shuffle,
    so a customer present in a third of all pairs costs one row per task.
    """
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))


def repeat_customers(transactions: DataFrame) -> DataFrame:
    """Popularity per product beside the customers who came back for it.

    A repeat customer bought the product on at least two different invoices.  Whether the
    invoices of a (product, customer) pair differ shows in the smallest and the largest of
    them, so every task reduces its lines to one row per pair before the shuffle.
    """
    pairs = (transactions
             .where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
             .groupBy("product_id", "customer_id")
             .agg((F.min("transaction_id") != F.max("transaction_id")).alias("again")))
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"),
                                           F.count_if("again").alias("repeat_customers"))
