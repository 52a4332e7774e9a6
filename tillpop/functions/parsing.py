"""Expressions that turn a raw till line into fields and typed values.

A till line is split at every comma; double quotes have no meaning, so a
quoted comma shifts the later fields.  Trailing commas are removed first, so a
line ending in empty fields has fewer fields.  Integers are strict: an
optional sign and ASCII digits, nothing else, within the type's range.  All of
it is built-in Spark expressions, evaluated inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of fields of a well-formed line:
# invoice, product, description, quantity, invoice time, unit price, customer, country.
FIELD_COUNT = 8

# Strict integer text: optional sign, then ASCII digits only.  \z anchors at
# the very end, so a trailing line terminator does not match.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def line_fields(line: Column) -> Column:
    """Split a line into at most nine fields after dropping trailing commas.

    Fields after the eighth are never read, so the ninth element just holds
    the unread rest of the line; the count still tells whether eight exist.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",", FIELD_COUNT + 1)


def quoted_line_fields(line: Column) -> Column:
    """Split a line like :func:`line_fields`, but not at commas within double quotes.

    Quotes are removed.  Cutting the line at them leaves every second piece outside; the commas
    there become quotes, which no piece holds any more, and part the fields.
    """
    pieces = F.split(F.rtrim(line, F.lit(",")), '"')
    outside = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit('"')))
                          .otherwise(piece))
    return F.split(F.array_join(outside, ""), '"', FIELD_COUNT + 1)


def field(fields: Column, position: int) -> Column:
    """Field by 1-based position, NULL when the line is too short."""
    return F.get(fields, position - 1)


def _strict(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast(type_name))


def strict_int(text: Column) -> Column:
    """32-bit integer, or NULL unless the text is a strict in-range integer."""
    return _strict(text, "int")


def strict_long(text: Column) -> Column:
    """64-bit integer, or NULL unless the text is a strict in-range integer."""
    return _strict(text, "bigint")
