"""DataFrame -> DataFrame building blocks of the popularity jobs."""

from tillpop.operators.parse import (
    ALL_COUNTRIES,
    TRANSACTION_COLUMNS,
    classify_lines,
    parse_transactions,
    rejected_rows,
)
from tillpop.operators.filters import filter_country, filter_positive_quantity, purchases
from tillpop.operators.aggregates import (
    country_purchases,
    customer_reach,
    distinct_pairs,
    pair_count,
    pair_count_approx,
    pair_count_by_country,
    popularity,
    popularity_approx,
    popularity_by_country,
    popularity_by_country_approx,
    popularity_by_month,
    repeat_customers,
    popularity_two_phase,
    rejected_counts,
    row_count,
    row_count_by_file,
)
from tillpop.operators.ranking import (
    list_products,
    number_rows,
    top_products,
    top_products_by_country,
)

__all__ = [
    "ALL_COUNTRIES", "TRANSACTION_COLUMNS", "classify_lines", "parse_transactions",
    "rejected_rows", "filter_country", "filter_positive_quantity", "purchases",
    "country_purchases", "customer_reach", "distinct_pairs", "pair_count", "pair_count_approx",
    "pair_count_by_country", "popularity", "popularity_approx", "popularity_by_country",
    "popularity_by_country_approx", "popularity_by_month", "repeat_customers", "popularity_two_phase", "rejected_counts",
    "row_count", "row_count_by_file", "list_products", "number_rows", "top_products",
    "top_products_by_country",
]
