"""Window specifications for time series, and basic operators built on them.

A series has at most one row per day (about 25,000 rows per century) regardless of market size, so
it fits in a single task. Feeds, requests and predictions are unbounded; they are first reduced to
one row per key, or handled by ``operators.skew``.

All windows here share the same partitioning and ordering, so chaining them requires only one
shuffle and one sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barcast.settings import require_positive


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys that identify a series, and the SQL ``OVER`` clauses built from them."""

    keys: tuple[str, ...]

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY date {frame})"

    @property
    def by_date(self) -> str:
        """The ``OVER`` clause for ``lag``, ``lead`` and ``row_number``."""
        return self._over()

    @property
    def so_far(self) -> str:
        """The ``OVER`` clause for cumulative aggregates."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    @property
    def whole(self) -> str:
        """The ``OVER`` clause for aggregates over the entire series, repeated on every row."""
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")


SYMBOL_SERIES = SeriesSpec(("symbol",))


def with_position(rows: DataFrame, series: SeriesSpec = SYMBOL_SERIES) -> DataFrame:
    """Add ``position``, the zero-based index by date, and ``series_rows``, the series length."""
    return rows.withColumns(
        {
            "position": expr(f"row_number() {series.by_date} - 1"),
            "series_rows": expr(f"count(*) {series.whole}"),
        }
    )


def get_latest_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` of each symbol's latest rows, with a zero-based ``row_no``."""
    require_positive(count=count)
    row_no = expr(f"int(position - greatest(series_rows - {count}, 0))")
    return with_position(rows).withColumn("row_no", row_no).filter("row_no >= 0")


def collect_series(
    rows: DataFrame,
    columns: Sequence[str],
    output_col: str,
    series: SeriesSpec = SYMBOL_SERIES,
) -> DataFrame:
    """Collect each series' dates and ``columns`` into the date-sorted struct array ``output_col``."""
    sorted_array_sql = (
        f"sort_array(collect_list(struct(date, {', '.join(columns)}))) AS {output_col}"
    )
    return rows.groupBy(*series.keys).agg(expr(sorted_array_sql))


def with_trailing_means(rows: DataFrame, **means: tuple[str, int]) -> DataFrame:
    """For each ``name=(expression, length)``, add the rolling mean over the last ``length`` rows.

    The mean is null until the symbol has that many rows. It is computed from the difference of two
    cumulative sums, because Spark re-evaluates a sliding frame for every row.
    """
    expressions = dict.fromkeys(expression for expression, _ in means.values())
    sum_cols = {
        expression: f"_sum_{index}" for index, expression in enumerate(expressions)
    }
    cumulative_df = rows.selectExpr(
        "*",
        f"row_number() {SYMBOL_SERIES.by_date} AS _count",
        *(
            f"sum({expression}) {SYMBOL_SERIES.so_far} AS {name}"
            for expression, name in sum_cols.items()
        ),
    )

    def rolling_mean_sql(sum_col: str, length: int) -> str:
        lagged_sum_sql = f"lag({sum_col}, {length}, 0D) {SYMBOL_SERIES.by_date}"
        return (
            f"if(_count >= {length}, ({sum_col} - {lagged_sum_sql}) / {length}, NULL)"
        )

    mean_exprs = (
        f"{rolling_mean_sql(sum_cols[expression], length)} AS {name}"
        for name, (expression, length) in means.items()
    )
    return cumulative_df.selectExpr("*", *mean_exprs).drop("_count", *sum_cols.values())
