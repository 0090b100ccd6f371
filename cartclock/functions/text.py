"""Parse fields and numbers from delimited text. Malformed input yields null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in export files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_PLAIN_INTEGER_PATTERN = r"\A *+[+-]?\d++(?:\.0*+)? *\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split a delimited line into fields and strip their enclosing quotes.

    Within a quoted field, separators are literal and a doubled quote is an escaped quote. An unterminated
    quoted field extends to the end of the line.
    """
    escaped_separator = re.escape(separator)
    field_pattern = (
        f'{escaped_separator}((?:"{_QUOTED_TEXT_PATTERN}"?)?[^{escaped_separator}]*)'
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, escaped_separator)
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def number(text: Column) -> Column:
    """Parse a decimal number with an optional sign, decimal point and exponent as a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def whole_number(text: Column) -> Column:
    """Parse an integral value, such as ``12``, ``12.0`` or ``1.2e1``, as a bigint without losing precision."""
    rounded = text.try_cast("decimal(19,0)").try_cast("bigint")
    digits = _significant_digits(text)
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    return (
        F.when(
            text.rlike(_PLAIN_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(digits == "", 0)
        .when(
            in_range & (digits == _significant_digits(rounded.cast("string"))), rounded
        )
    )


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
