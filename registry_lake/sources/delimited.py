"""Parse headerless, semicolon-delimited Latin-1 extracts with optional quoting and quotes escaped by doubling.

Spark's CSV reader silently accepts malformed quoting, drops NUL characters, and exposes neither line numbers nor
field counts. The registry needs all of these handled, so records are split with a single anchored regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    endswith,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    try_element_at,
    when,
)

from registry_lake.functions.columns import any_of
from registry_lake.operators.numbering import RUN, Numbering
from registry_lake.schemas import LINEAGE_COLUMNS, Layout

DEFECT_COLUMNS = (*LINEAGE_COLUMNS, "defect", "field_count", "line_text")

# Matches one valid field and its delimiter, anchored to the previous match. Stops at the first malformed field.
_FIELD_PATTERN = r'\G("?+)((?<=")[^"]*(?:""[^"]*)*+|[^";]*)\1;'
# Trailing sentinel field that cannot occur in Latin-1 text. It is matched only if the whole record is well-formed.
_END_SENTINEL = "Ā"


def filter_record_lines(lines_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Keep non-null, non-empty lines from files that match one of the layouts."""
    matches_layout = any_of(
        col("source_file").endswith(layout.suffix) for layout in layouts
    )
    return lines_df.filter(matches_layout & (length("line_bytes") > 0))


def split_fields(lines_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Split ``line_bytes`` into ``fields`` and validate each record against its file's layout.

    Adds ``line_text``, ``field_count`` and ``defect``, which is null, bad_quoting, too_short or too_long.
    """
    layout_counts = [
        when(col("source_file").endswith(layout.suffix), len(layout.fields))
        for layout in layouts
    ]
    actual_count = col("field_count")
    expected_count = coalesce(*layout_counts)
    count_defect = when(actual_count < expected_count, "too_short").when(
        actual_count > expected_count, "too_long"
    )
    fields = regexp_extract_all(
        concat("line_text", lit(f";{_END_SENTINEL};")), lit(_FIELD_PATTERN), 2
    )
    return (
        lines_df.withColumn("line_text", decode("line_bytes", "ISO-8859-1"))
        # Using a generator (explode) makes Spark evaluate the regex once instead of in every downstream filter.
        .withColumn("fields", explode(array(fields)))
        .withColumn(
            "field_count",
            when(
                try_element_at("fields", lit(-1)) == _END_SENTINEL, size("fields") - 1
            ),
        )
        .withColumn(
            "defect", when(actual_count.isNull(), "bad_quoting").otherwise(count_defect)
        )
        .drop("line_bytes")
    )


def is_quarantined() -> Column:
    """Return a predicate for records that cannot be loaded. Short records load with nulls for missing fields."""
    return col("defect").isNotNull() & (col("defect") != "too_short")


def parse_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into the layout's named string columns. Only quarantined records keep their ``line_text``."""

    def parse_field(position: int) -> Column:
        text = get("fields", position)
        has_value = (position < col("field_count")) & ~text.isin(
            "", *layout.null_tokens
        )
        return when(has_value, replace(text, lit('""'), lit('"')))

    columns = {
        name: parse_field(position) for position, name in enumerate(layout.fields)
    }
    split_df = split_fields(lines_df, [layout])
    return split_df.withColumns(
        {**columns, "line_text": when(is_quarantined(), col("line_text"))}
    ).drop("fields")


def filter_loadable(records_df: DataFrame) -> DataFrame:
    """Return the parsed records that are not quarantined, without the diagnostic columns."""
    return records_df.filter(~is_quarantined()).drop(
        "defect", "field_count", "line_text"
    )


def quarantined(records_df: DataFrame) -> DataFrame:
    """Return the parsed records with too many fields or malformed quoting."""
    return records_df.filter(col("line_text").isNotNull())


def read_lines(
    spark: SparkSession, extract_dir: str, layouts: Sequence[Layout]
) -> DataFrame:
    """Read the extract files under a directory as ``source_file``, ``source_pos`` and ``line_bytes``.

    Large files are read in parallel splits with their original line numbers, so multiline records are not supported.
    """
    pattern = "*{" + ",".join(layout.suffix for layout in layouts) + "}"
    text_df = spark.read.text(
        extract_dir, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # The text source returns each line's raw bytes without decoding them.
    line = col("value").cast("binary")
    line_without_cr = substring(
        line, 1, length(line) - endswith(line, lit(b"\r")).cast("int")
    )
    splits_df = text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias(RUN),
        line_without_cr.alias("line_bytes"),
    )
    numbered_df = Numbering(splits_df, ["source_file"]).numbered()
    return numbered_df.select(
        "source_file", col("row_no").alias("source_pos"), "line_bytes"
    )
