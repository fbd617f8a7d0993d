"""Whitespace normalisation and strict string parsing. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, when

_WHITE_SPACE = r"\p{IsWhite_Space}"
# Listings also treat the separator control characters U+001C to U+001F as whitespace.
_BLANK = rf"[{_WHITE_SPACE}\x1c-\x1f]"

# Stricter than Spark's casts, which accept '2024-1-5 noon', '1d', '0x1p3' and 'NaN'.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip(text: Column | str) -> Column:
    """Trim surrounding whitespace. The lookbehind avoids rescanning long internal runs."""
    return regexp_replace(text, rf"\A{_BLANK}++|(?<!{_BLANK}){_BLANK}++\z", "")


def tidy(text: Column | str) -> Column:
    """Trim, then collapse each run of two or more whitespace characters into one space."""
    return regexp_replace(strip(text), _BLANK + "{2,}", " ")


def parse_day(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, allowing surrounding whitespace."""
    pattern = rf"\A{_WHITE_SPACE}*+({DAY_PATTERN}){_WHITE_SPACE}*+\z"
    # Fast path: most values are in Spark's canonical format, and a round-trip cast beats the regex.
    parsed_date = text.try_cast("date")
    is_canonical = (parsed_date.cast("string") == text) & (text >= "0001")
    return when(is_canonical, parsed_date).otherwise(
        regexp_extract(text, pattern, 1).try_cast("date")
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, allowing a sign, exponent and surrounding spaces."""
    return when(text.rlike(rf"\A *+{NUMBER_PATTERN} *+\z"), text.try_cast("double"))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal (precision up to 20, scale up to 8), rounding half up; null on failure."""
    # Check the magnitude as a double first, since a decimal cast would expand extreme exponents.
    magnitude = F.abs(text.try_cast("double"))
    return when(magnitude < 1e-9, "0").when(magnitude < 1e20, text).try_cast(data_type)


def parse_positive_int(text: Column | str) -> Column:
    """Parse ASCII digits as a positive 32-bit int, allowing a plus sign and surrounding spaces."""
    return regexp_extract(text, r"\A *+\+?0*+([0-9]++) *+\z", 1).try_cast("int")
