"""Row filters and the projection to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpop.operators.parse import ALL_COUNTRIES, country_matches


def filter_positive_quantity(transactions: DataFrame) -> DataFrame:
    """Transactions with quantity above zero.  Each row is tested alone: a
    return does not cancel an earlier purchase."""
    return transactions.where(F.col("quantity") > 0)


def filter_country(transactions: DataFrame, country: str) -> DataFrame:
    """Transactions whose country equals ``country`` character for character.

    ``all`` keeps every row; no filter is added for it at all.
    """
    if country == ALL_COUNTRIES:
        return transactions
    return transactions.where(country_matches(F.col("country"), country))


def purchases(transactions: DataFrame, country: str = ALL_COUNTRIES,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """(product_id, customer_id) of every qualifying transaction, repeats kept.

    Qualifying: quantity above zero and the selected country.  Rows without a
    valid customer are left out; they are the ``bad_customer_id`` lines.
    """
    selected = filter_country(filter_positive_quantity(transactions), country)
    return (selected.where(F.col("customer_id").isNotNull())
            .select(*keep, "product_id", "customer_id"))
