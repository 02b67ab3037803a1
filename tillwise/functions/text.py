"""Column expressions for normalizing text and parsing numbers and timestamps."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in export files.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

_INTEGER = r"\A *[+-]?\d+ *\z"
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)? *\z"
_ISO_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d *\z"
_MONTH_FIRST_TIME = r"\A *(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d) *\z"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces.

    Skips the regex in the common case where the text starts and ends with a visible ASCII
    character.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that Unicode homoglyphs never match ASCII letters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_missing(text: Column) -> Column:
    """Replace ``MISSING_VALUES`` with null, leaving other values unchanged."""
    return F.when(~text.isin(*MISSING_VALUES), text)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null for invalid input."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent; return null if invalid."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` (also with ``T``) as ``timestamp_ntz``.

    Returns null for other formats and for invalid dates or times.
    """
    reordered = F.regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4")
    iso = F.when(text.rlike(_ISO_TIME), text).when(
        text.rlike(_MONTH_FIRST_TIME), reordered
    )
    return iso.try_cast("timestamp_ntz")


def require_parsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` could not be parsed."""
    parse_error = F.raise_error(F.concat(F.lit(f"unreadable {field_name}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))
