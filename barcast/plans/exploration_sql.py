"""DuckDB reference queries for the ``exploration`` jobs with their default options."""

from barcast.plans.shared_sql import SERIES_CTES, join_formatted, unpivot_returns_sql
from barcast.schemas import OHLCV_COLUMNS

_TRAINING_CTES = f"""{SERIES_CTES},
training AS {unpivot_returns_sql("samples WHERE split = 'train'")},
summaries AS (
    SELECT symbol, feature, count(*) AS n_rows, avg(value) AS mean, stddev_samp(value) AS stddev,
        min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
        max(value) AS maximum,
        CASE WHEN count(*) >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT close_r) > 1
            THEN corr(close_r, value) END AS corr_close,
        CASE WHEN count(DISTINCT value) > 1 THEN regr_slope(close_r, value) END AS slope,
        CASE WHEN count(DISTINCT value) > 1 THEN regr_intercept(close_r, value) END AS intercept
    FROM training GROUP BY symbol, feature)
"""

BOX_STATS = f"""WITH {SERIES_CTES},
boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.5) OVER w AS median,
        quantile_cont(value, 0.75) OVER w AS q3
    FROM {unpivot_returns_sql("kept")} WINDOW w AS (PARTITION BY symbol, feature)),
fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) AS is_low, value > q3 + 1.5 * (q3 - q1) AS is_high
    FROM boxed)
SELECT symbol, feature, count(*) AS n_rows, q1, median, q3,
    least(q1, min(value) FILTER (NOT is_low)) AS whisker_low,
    greatest(q3, max(value) FILTER (NOT is_high)) AS whisker_high,
    count(*) FILTER (is_low OR is_high) AS n_outliers,
    coalesce(list(value ORDER BY value) FILTER (is_low OR is_high), []) AS outliers
FROM fenced GROUP BY symbol, feature, q1, median, q3
"""

HISTOGRAMS = f"""WITH {_TRAINING_CTES}
SELECT symbol, feature, bin::INT AS bin, minimum + bin * (maximum - minimum) / 20 AS bin_start,
    minimum + (bin + 1) * (maximum - minimum) / 20 AS bin_end,
    count(*) FILTER (least(19, floor(20 * (value - minimum) / (maximum - minimum))) = bin) AS n_rows
FROM training JOIN summaries USING (symbol, feature), range(20) AS bins(bin)
WHERE minimum < maximum GROUP BY symbol, feature, bins.bin, minimum, maximum
"""

DENSITY_CURVES = f"""WITH {_TRAINING_CTES},
grid AS (
    SELECT *, minimum + point * (maximum - minimum) / 199 AS x, 3 * stddev * pow(n_rows, -0.2) AS h
    FROM summaries, range(200) AS points(point) WHERE minimum < maximum)
SELECT symbol, feature, point::INT AS point, x,
    avg(exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi()))) AS density,
    density * any_value(n_rows * (maximum - minimum) / 20) AS scaled_count
FROM grid JOIN training USING (symbol, feature) GROUP BY symbol, feature, grid.point, x
"""

PAIR_REGRESSIONS = f"""WITH {_TRAINING_CTES}
SELECT symbol, feature, n_rows, corr_close AS correlation, slope, intercept
FROM summaries WHERE feature IN ('open_r', 'volume_r') AND n_rows >= 3
"""

TRAINING_SUMMARIES = (
    f"WITH {_TRAINING_CTES} SELECT * EXCLUDE (slope, intercept) FROM summaries"
)

_STAGES = """
    SELECT symbol, '{0}' AS measure, 'level' AS stage, {0}::DOUBLE AS value FROM kept
    UNION ALL SELECT symbol, '{0}', 'return', {0}_r FROM kept
    UNION ALL SELECT symbol, '{0}', 'trimmed', {0}_r FROM trimmed
"""

SKEWNESS_BY_STAGE = f"""WITH {SERIES_CTES},
centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY symbol, measure, stage) AS deviation
    FROM ({join_formatted(_STAGES, OHLCV_COLUMNS, " UNION ALL ")}))
SELECT symbol, measure, stage, count(*) AS n_rows, CASE WHEN min(value) < max(value)
    THEN avg(pow(deviation, 3)) / pow(avg(pow(deviation, 2)), 1.5) END AS skewness
FROM centred GROUP BY symbol, measure, stage HAVING count(*) >= 3
"""
