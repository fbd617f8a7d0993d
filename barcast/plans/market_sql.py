"""DuckDB reference query for the only exact job in ``market``, with its default options."""

from barcast.plans.shared_sql import SERIES_CTES, unpivot_returns_sql

_BIN_TEMPLATE = """CASE WHEN min({0}) OVER w = max({0}) OVER w THEN 0 ELSE least(19,
    floor(20 * ({0} - min({0}) OVER w) / (max({0}) OVER w - min({0}) OVER w))) END::INT"""

PAIR_DENSITY_SQL = f"""WITH {SERIES_CTES},
binned AS (
    SELECT symbol, feature, {_BIN_TEMPLATE.format("value")} AS x_bin, {_BIN_TEMPLATE.format("close_r")} AS y_bin
    FROM {unpivot_returns_sql("samples WHERE split = 'train'", ("open_r", "volume_r"))}
    WINDOW w AS (PARTITION BY feature))
SELECT feature, x_bin, y_bin, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
FROM binned GROUP BY ALL
"""
