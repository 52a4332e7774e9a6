"""Jobs over the till log table (``shop_log`` in a folder of Parquet tables).

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame.  The log table holds one row per physical line of every
delivered till file, so these jobs see exactly the lines a text read of the
till files would give, with Parquet's column pruning: only ``line`` (plus the
delivery columns where a job needs them) is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpop import operators as ops
from tillpop.sources.invoices import read_invoice_lines
from tillpop.sources.logs import read_shop_log, shop_log_lines

# The seller's home market, the default country of single-country jobs.
HOME_COUNTRY = "United Kingdom"
TOP_H = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_log_lines(read_shop_log(spark, tables_dir))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions of every parseable till line."""
    return ops.parse_transactions(_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str,
                   country: str = ops.ALL_COUNTRIES) -> DataFrame:
    """Every unusable till line with its reason (value, reason)."""
    return ops.rejected_rows(_lines(spark, tables_dir), country)


def positive_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with quantity above zero (returns and zero lines dropped)."""
    return ops.filter_positive_quantity(transactions(spark, tables_dir))


def country_transactions(spark: SparkSession, tables_dir: str,
                         country: str = HOME_COUNTRY) -> DataFrame:
    """Transactions of one country, matched exactly."""
    return ops.filter_country(transactions(spark, tables_dir), country)


def purchase_rows(spark: SparkSession, tables_dir: str,
                  country: str = ops.ALL_COUNTRIES) -> DataFrame:
    """(product_id, customer_id) per qualifying transaction, repeats kept."""
    return ops.purchases(transactions(spark, tables_dir), country)


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of till lines, before any parsing."""
    return ops.row_count(_lines(spark, tables_dir))


def pairs(spark: SparkSession, tables_dir: str,
          country: str = ops.ALL_COUNTRIES) -> DataFrame:
    """Distinct (product_id, customer_id) among purchases."""
    return ops.distinct_pairs(purchase_rows(spark, tables_dir, country))


def pair_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct product-customer pairs."""
    return ops.pair_count(pairs(spark, tables_dir))


def product_popularity(spark: SparkSession, tables_dir: str,
                       country: str = ops.ALL_COUNTRIES) -> DataFrame:
    """Distinct customers per product."""
    return ops.popularity(pairs(spark, tables_dir, country))


def product_popularity_two_phase(spark: SparkSession, tables_dir: str,
                                 groups: int = 8) -> DataFrame:
    """Distinct customers per product from partial counts over customer groups."""
    return ops.popularity_two_phase(pairs(spark, tables_dir), groups)


def top_ten(spark: SparkSession, tables_dir: str, h: int = TOP_H) -> DataFrame:
    """The most popular products: position, product_id, popularity."""
    return ops.top_products(product_popularity(spark, tables_dir), h)


def product_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with its popularity, ascending product id."""
    return ops.list_products(product_popularity(spark, tables_dir))


def _country_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.country_purchases(transactions(spark, tables_dir))


def country_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity of every product in every country, in one job."""
    return ops.popularity_by_country(_country_purchases(spark, tables_dir))


def country_top_ten(spark: SparkSession, tables_dir: str, h: int = TOP_H) -> DataFrame:
    """The most popular products of every country."""
    return ops.top_products_by_country(country_popularity(spark, tables_dir), h)


def country_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product-customer pairs per country."""
    return ops.pair_count_by_country(_country_purchases(spark, tables_dir))


def delivery_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per delivery and reason."""
    return ops.rejected_counts(read_shop_log(spark, tables_dir))


def delivery_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per delivery (file_name, arrived_at)."""
    return ops.row_count_by_file(read_shop_log(spark, tables_dir))


def popularity_both_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity over till and web shop purchases together; a customer counts once."""
    till = purchase_rows(spark, tables_dir)
    web = (read_invoice_lines(spark, tables_dir)
           .where((F.col("quantity") > 0) & F.col("customer_id").isNotNull())
           .select(F.col("stock_code").alias("product_id"), "customer_id"))
    return ops.popularity(ops.distinct_pairs(till.unionByName(web)))


def approx_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog, ~0.8% error)."""
    return ops.popularity_approx(purchase_rows(spark, tables_dir))


def approx_top_ten(spark: SparkSession, tables_dir: str, h: int = TOP_H) -> DataFrame:
    """Top products by estimated popularity."""
    return ops.top_products(approx_popularity(spark, tables_dir), h)


def approx_pair_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct product-customer pairs (~0.2% error)."""
    return ops.pair_count_approx(purchase_rows(spark, tables_dir))


def approx_country_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated popularity of every product in every country."""
    return ops.popularity_by_country_approx(_country_purchases(spark, tables_dir))


def monthly_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per product per invoice month."""
    return ops.popularity_by_month(transactions(spark, tables_dir))


def customer_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products bought per customer."""
    return ops.customer_reach(pairs(spark, tables_dir))


def product_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity and repeat customers of every product."""
    return ops.repeat_customers(transactions(spark, tables_dir))
