"""Column expressions shared by the operators."""

from tillpop.functions.parsing import (
    FIELD_COUNT,
    field,
    line_fields,
    quoted_line_fields,
    strict_int,
    strict_long,
)

__all__ = [
    "FIELD_COUNT", "field", "line_fields", "quoted_line_fields", "strict_int", "strict_long",
    
]
