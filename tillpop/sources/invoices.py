"""The web shop export: one typed row per invoice line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``invoice_lines`` table (invoice_no, stock_code, description, quantity,
    invoice_ts, unit_price, customer_id, country, received_at)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/invoice_lines.parquet")
