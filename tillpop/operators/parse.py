"""Parsing and validation of raw till lines.

Every line gets a rejection reason or none.  The first matching reason wins:

* ``too_few_fields`` - fewer than eight fields once trailing commas are gone
  (blank lines included);
* ``bad_quantity`` - field 4 is not a strict 32-bit integer (header lines
  included);
* ``bad_customer_id`` - the line would be a purchase (quantity above zero and
  the selected country) but field 7 is not a strict 64-bit integer; guest
  sales with an empty customer field land here.

Lines with the first two reasons cannot be typed at all.  Lines with the third
are typed, with a NULL customer, and are never purchases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpop.functions.parsing import FIELD_COUNT, field, line_fields, strict_int, strict_long

# The literal country argument that selects every country.
ALL_COUNTRIES = "all"

TOO_FEW_FIELDS = "too_few_fields"
BAD_QUANTITY = "bad_quantity"
BAD_CUSTOMER_ID = "bad_customer_id"
# A line rejected for one of these cannot become a typed row; one with a bad customer can.
UNTYPABLE_REASONS = (TOO_FEW_FIELDS, BAD_QUANTITY)

TRANSACTION_COLUMNS = [
    "transaction_id", "product_id", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]


def country_matches(country_col: Column, country: str) -> Column:
    """Exact, case- and space-sensitive match; ``all`` matches every row."""
    if country == ALL_COUNTRIES:
        return F.lit(True)
    return country_col == F.lit(country)


def classify_lines(lines: DataFrame, country: str = ALL_COUNTRIES,
                   keep: Sequence[str] = (), value_col: str = "value",
                   split: Callable[[Column], Column] = line_fields) -> DataFrame:
    """Parse every line, cut into fields by ``split``, and attach its rejection reason (NULL when accepted).

    Columns: ``keep``, value, the eight transaction columns, reason and
    is_purchase (a valid line with quantity above zero, the selected country
    and a valid customer).  Typed columns are NULL where a line is too short.
    """
    split = lines.select(*keep, F.col(value_col).alias("value"),
                         split(F.col(value_col)).alias("_fields"))
    fields = F.col("_fields")
    parsed = F.struct(
        F.size(fields).alias("_n"),
        field(fields, 1).alias("transaction_id"),
        field(fields, 2).alias("product_id"),
        field(fields, 3).alias("description"),
        strict_int(field(fields, 4)).alias("quantity"),
        field(fields, 5).alias("invoice_date"),
        field(fields, 6).alias("unit_price"),
        strict_long(field(fields, 7)).alias("customer_id"),
        field(fields, 8).alias("country"),
    )
    # The typed fields come out of a one-element generator.  Catalyst never
    # pushes a predicate on generated columns below the generator, so later
    # filters (on the reason, the quantity, ...) read the parsed values
    # instead of re-splitting the line once per predicate.
    typed = split.select(*keep, "value", F.inline(F.array(parsed)))
    wants = (F.col("quantity") > 0) & country_matches(F.col("country"), country)
    reason = (F.when(F.col("_n") < FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
              .when(F.col("quantity").isNull(), F.lit(BAD_QUANTITY))
              .when(wants & F.col("customer_id").isNull(), F.lit(BAD_CUSTOMER_ID)))
    is_purchase = ((F.col("_n") >= FIELD_COUNT) & F.coalesce(wants, F.lit(False))
                   & F.col("customer_id").isNotNull())
    return typed.select(*keep, "value", *TRANSACTION_COLUMNS,
                        reason.alias("reason"), is_purchase.alias("is_purchase"))


def parse_transactions(lines: DataFrame, keep: Sequence[str] = (),
                       value_col: str = "value") -> DataFrame:
    """Typed transactions: one row per line with eight fields and a valid quantity.

    Repeats are kept.  ``customer_id`` is NULL unless field 7 is a strict 64-bit
    integer.  Text fields are exact (untrimmed, case kept, possibly empty).
    """
    classified = classify_lines(lines, ALL_COUNTRIES, keep, value_col)
    return (classified
            .where(F.col("reason").isNull() | (F.col("reason") == BAD_CUSTOMER_ID))
            .select(*keep, *TRANSACTION_COLUMNS))


def rejected_rows(lines: DataFrame, country: str = ALL_COUNTRIES,
                  keep: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """Every line that cannot be used under ``country``, with its reason.

    Columns: ``keep``, value, reason.  Repeats are kept.
    """
    classified = classify_lines(lines, country, keep, value_col)
    return classified.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")
