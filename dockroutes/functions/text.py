"""Column expressions for validating and parsing lines of text.

``from_csv`` silently repairs malformed quoting, so CSV records are validated against the grammar
defined here. All regex repetitions are possessive, so matching takes linear time and constant stack
space regardless of line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_RECORD = rf"\A{CSV_FIELD}(?:,{CSV_FIELD})*+\z"
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BLANK = r"\A[\x00-\x20]*+\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and control characters."""
    return line.rlike(BLANK)


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is a number with optional sign, fraction and exponent."""
    return text.rlike(DECIMAL_NUMBER)


def csv_fields(line: Column, num_fields: int) -> Column:
    """Return the first ``num_fields`` fields of a CSV record, possibly still quoted.

    Returns null unless every field is either unquoted, with no quotes or commas, or fully quoted
    with embedded quotes doubled. Most records quote all fields or none and have no embedded quotes;
    these use a plain split, which is much faster than matching the grammar.
    """
    # If all fields are quoted, this strips the quotes and surrounds each field with newlines.
    unquoted = F.replace(
        F.concat(F.lit('",'), line, F.lit(',"')), F.lit('","'), F.lit("\n")
    )
    all_quoted = ~unquoted.contains('"') & ~line.contains("\n")
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD}),")
    )
    return (
        F.when(
            ~line.contains('"'),
            F.slice(F.split(line, ",", num_fields + 1), 1, num_fields),
        )
        .when(
            all_quoted, F.slice(F.split(unquoted, "\n", num_fields + 2), 2, num_fields)
        )
        .when(line.rlike(CSV_RECORD), F.slice(matched_fields, 1, num_fields))
    )


def csv_value(fields: Column, index: int) -> Column:
    """Unquote the :func:`csv_fields` element at zero-based ``index``; null if missing or empty."""
    field = F.get(fields, index)
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def may_contain_csv_value(line: Column, value: str) -> Column:
    """Cheaply prefilter for records with a field equal to ``value``.

    May return false positives, but never false negatives.
    """
    return line.contains(value.replace('"', '""'))
