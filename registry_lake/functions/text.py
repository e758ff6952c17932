"""Text cleaning."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# All whitespace characters in Latin-1.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
# Anything outside printable ASCII.
_UNPRINTABLE = "[^ -~]"


def _propagate_nulls(text: Column, cleaned: Column) -> Column:
    """Make it explicit to the optimizer that the cleaned value is null if and only if the input is null.

    Downstream null checks can then be pushed down to the scan instead of re-evaluating the cleaning expression.
    """
    return when(text.isNotNull(), coalesce(cleaned, lit("")))


def trim_space(text: Column) -> Column:
    """Trim all leading and trailing whitespace, preserving accents and case."""
    return _propagate_nulls(text, btrim(text, lit(WHITE_SPACE)))


def to_ascii(text: Column) -> Column:
    """Remove characters outside printable ASCII, then trim spaces: ``" JOÃO"`` becomes ``"JOO"``."""
    return _propagate_nulls(text, trim(regexp_replace(text, _UNPRINTABLE, "")))


def strip_mask(text: Column) -> Column:
    """Like ``to_ascii``, but also remove masking asterisks: ``"***123456**"`` becomes ``"123456"``."""
    return _propagate_nulls(
        text, trim(regexp_replace(replace(text, lit("*")), _UNPRINTABLE, ""))
    )


def squeeze_name(name: Column) -> Column:
    """Uppercase ASCII letters and collapse consecutive spaces."""
    upper = translate(name, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return regexp_replace(upper, " {2,}", " ")


def normalize_alphanumeric(name: Column) -> Column:
    """Keep only ASCII letters and digits, converted to uppercase."""
    return F.upper(regexp_replace(name, "[^A-Za-z0-9]", ""))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the entire string matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def clean_columns(
    df: DataFrame,
    clean_fn: Callable[[Column], Column],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Apply ``clean_fn`` to the given columns, or to all string columns by default."""
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: clean_fn(col(name)) for name in columns})
