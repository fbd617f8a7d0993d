"""CSV support for bars: strict parsing of manually maintained files and the store's export format."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, max_by, struct, translate, when

from barcast.functions.text import DAY_PATTERN, NUMBER_PATTERN
from barcast.schemas import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS

CSV_COLUMNS = ("date", "symbol", *OHLCV_COLUMNS)

# Quotes are escaped by doubling inside quoted fields, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Bits of a line ID reserved for the offset within a file, enough for files of up to 1 TiB.
_OFFSET_BITS = 40


def build_csv_schema(price_type: str) -> str:
    """Return the DDL schema of a bar CSV file, in column order."""
    price_fields = ", ".join(f"{column} {price_type}" for column in PRICE_COLUMNS)
    return f"date date, symbol string, {price_fields}, volume bigint"


def _build_field_pattern(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


_LINE_PATTERN = ",".join(
    [
        _build_field_pattern(DAY_PATTERN),
        '(?:[^",][^,]*+|"(?:[^"]++|"")++")',
        *[_build_field_pattern(f"(?:{NUMBER_PATTERN})?")] * len(PRICE_COLUMNS),
        _build_field_pattern("(?:[+-]?[0-9]++)?"),
    ]
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``csv_lines``, with ``line_id`` increasing by file name, then line order.

    Lines are numbered within each file split, starting from the split's byte offset. A line
    has at least one byte, so numbers from different splits cannot collide.
    """
    lines = spark.read.text(path)
    file_paths = pa.array(sorted(lines.inputFiles()), pa.string())
    files = spark.createDataFrame(
        pa.table({"file": file_paths, "file_id": np.arange(len(file_paths))})
    )
    lines_with_metadata = lines.selectExpr(
        "value AS line",
        "input_file_name() AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
    )
    split_row_number = (
        "row_number() OVER (PARTITION BY file, split_start ORDER BY read_order)"
    )
    return (
        lines_with_metadata.selectExpr(
            "*", f"split_start + {split_row_number} AS place"
        )
        .join(files, "file")
        .selectExpr(
            f"shiftleft(file_id, {_OFFSET_BITS}) + place AS line_id", "file_id", "line"
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``fault``: null for a well-formed bar, ``header`` for a header, or an error code."""
    line = col("line")
    date = expr("""try_cast(btrim(substring_index(line, ',', 1), '"') AS date)""")
    volume = expr("""btrim(substring_index(line, ',', -1), '"')""")
    is_header = translate(line, '"', "") == ",".join(CSV_COLUMNS)
    value_error = when(date.isNull(), "bad_date").when(
        (volume != "") & volume.try_cast("bigint").isNull(), "unfit"
    )
    error = when(line.rlike(rf"\A{_LINE_PATTERN}\z"), value_error).when(
        is_header, "header"
    )
    return lines.withColumn("fault", error.otherwise("bad_fields"))


def parse_lines(lines: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Parse well-formed lines into bars with their ``line_id``, optionally filtered by symbol."""
    parsed = from_csv("line", build_csv_schema("double"), CSV_DIALECT).alias("bar")
    bars = lines.select("line_id", parsed).select("line_id", "bar.*")
    if symbols is None:
        return bars
    symbol_list = [symbols] if isinstance(symbols, str) else list(symbols)
    return bars.filter(col("symbol").isin(symbol_list))


def deduplicate_csv_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the one with the highest ``line_id``."""
    latest_bar = max_by(struct(*OHLCV_COLUMNS), "line_id").alias("bar")
    return bars.groupBy(*BAR_KEY).agg(latest_bar).select(*BAR_KEY, "bar.*")
