"""String parsers. Invalid values become null regardless of the session's ANSI mode.

Spark's casts accept input that is invalid in the extracts (padding, partial dates, non-ASCII digits), so each
parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    replace,
    substring_index,
    when,
)

from registry_lake.functions.text import matches_fully

MONEY = "decimal(20,2)"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as an int, returning null on overflow."""
    return when(matches_fully(text, "[+-]?[0-9]++"), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse a number with a decimal comma or point and no thousands separator, rounding to the nearest cent.

    Ties round away from zero (HALF_UP).
    """
    normalized = replace(text, lit(","), lit("."))
    exponent = substring_index(lower(normalized), "e", -1).try_cast("double")
    # The cast would reject 0e99 as an overflow and try to fully expand 1e-999999999, so exponents too extreme
    # for the mantissa to offset are handled before casting.
    max_exponent = length(normalized) + 20
    is_zero = normalized.rlike(r"\A[-+.0]+[eE]") | (exponent < -max_exponent)
    scientific = when(is_zero, "0").when(exponent <= max_exponent, normalized)
    validated = when(matches_fully(normalized, _DECIMAL), normalized).when(
        matches_fully(normalized, _DECIMAL + _EXPONENT), scientific
    )
    return validated.try_cast(MONEY)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in the years 1 to 9999, formatted exactly as yyyyMMdd or yyyy-MM-dd."""
    digits = replace(text, lit("-"))
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(
        matches_fully(text, "(?!0000)[0-9]{4}(?:[0-9]{4}|-[0-9]{2}-[0-9]{2})"),
        iso_date.try_cast("date"),
    )
