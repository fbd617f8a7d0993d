"""Statistics of returns pooled by sector or across the whole market.

Group sizes are unbounded, so each group is pre-aggregated into sketches or bins before the shuffle.
Most statistics take two passes: the first computes global aggregates, which the second uses as
literals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from barcast.functions.columns import (
    explode_structs,
    format_each,
    exprs,
    unpivot_columns,
)
from barcast.operators.distributions import (
    CURVE_POINTS,
    EXPLANATORY_RETURNS,
    SMOOTHING,
    bin_of,
    grid_x,
)
from barcast.schemas import RETURN_COLUMNS
from barcast.session import checkpoint

# Number of bins per bandwidth, and the kernel's truncation radius in bandwidths. Together they
# keep the approximation error within 0.3% of the peak density.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9

_SKETCHES_PER_MERGE = 64

_MIN_MAX_TEMPLATES = ("min({0}) AS {0}_min", "max({0}) AS {0}_max")


def _with_global_aggregates(
    df: DataFrame, features: tuple[str, ...], *templates: str
) -> DataFrame:
    """Compute each feature's global aggregates once and add them as literal columns."""
    checkpointed_df = checkpoint(df)
    aggregates_df = checkpointed_df.selectExpr(
        *(template.format(name) for template in templates for name in features)
    )
    row = aggregates_df.first()
    return checkpointed_df.withColumns(
        {name: lit(row[name]).cast(dtype) for name, dtype in aggregates_df.dtypes}
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, probabilities: Sequence[float], k: int
) -> DataFrame:
    """Compute ``n_rows`` and each return's exact range and approximate ``_quantiles`` per group.

    KLL sketches of size ``k`` have a rank error of up to about ``3 / k``. Tree aggregation ensures
    that no task receives a sketch from every input partition, however large a group is.
    """
    sketch_templates = (
        *_MIN_MAX_TEMPLATES,
        f"kll_sketch_agg_double({{0}}, {k}) AS {{0}}",
    )
    merge_templates = ("min({0}_min) AS {0}_min", "max({0}_max) AS {0}_max")
    merge_templates += (f"kll_merge_agg_double({{0}}, {k}) AS {{0}}",)
    tree_levels = (
        (
            f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}",
            "count(*)",
            sketch_templates,
        ),
        (f"slot DIV {_SKETCHES_PER_MERGE}", "sum(n_rows)", merge_templates),
        ("0", "sum(n_rows)", merge_templates),
    )
    for bucket_sql, count_sql, templates in tree_levels:
        agg_exprs = (
            template.format(name) for template in templates for name in RETURN_COLUMNS
        )
        grouped = df.withColumn("slot", expr(bucket_sql)).groupBy(group_col, "slot")
        df = grouped.agg(*exprs(f"{count_sql} AS n_rows", *agg_exprs))
    ranks_sql = f"array({', '.join(format_each('{0}D', probabilities))})"
    quantile_exprs = format_each(
        f"kll_sketch_get_quantile_double({{0}}, {ranks_sql}) AS {{0}}_quantiles",
        RETURN_COLUMNS,
    )
    return df.selectExpr("*", *quantile_exprs).drop("slot", *RETURN_COLUMNS)


def estimate_trim_bounds(
    df: DataFrame, lower: float, upper: float, k: int
) -> DataFrame:
    """Estimate two quantiles per return, with the exact count of rows strictly between them."""
    pooled_df = checkpoint(df.select(*RETURN_COLUMNS)).selectExpr(
        "*", "'market' AS pool"
    )
    quantiles_row = estimate_quantiles(pooled_df, "pool", (lower, upper), k).first()
    bounds = {
        f"{name}_limits": lit(
            quantiles_row[f"{name}_quantiles"] if quantiles_row else [0.0, 0.0]
        )
        for name in RETURN_COLUMNS
    }
    summary_template = """struct('{0}' AS feature, count(*) AS n_rows,
        first({0}_limits[0]) AS lower_bound, first({0}_limits[1]) AS upper_bound,
        count_if({0} > {0}_limits[0] AND {0} < {0}_limits[1]) AS n_inside)"""
    return (
        pooled_df.withColumns(bounds)
        .select(explode_structs(format_each(summary_template, RETURN_COLUMNS)))
        .filter("n_rows > 0")
    )


def estimate_box_stats(df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Compute the exact range and approximate quartiles for each group and return."""
    quantiles_df = estimate_quantiles(
        df.select(group_col, *RETURN_COLUMNS), group_col, (0.25, 0.5, 0.75), k
    )
    feature_stats = unpivot_columns(
        "feature",
        RETURN_COLUMNS,
        n_rows="n_rows",
        minimum="{0}_min",
        q1="{0}_quantiles[0]",
        median="{0}_quantiles[1]",
        q3="{0}_quantiles[2]",
        maximum="{0}_max",
    )
    return quantiles_df.select(group_col, feature_stats)


def estimate_densities(df: DataFrame) -> DataFrame:
    """Compute a binned kernel density estimate for each non-constant return.

    Each bin is represented by its mean and weighted by its row count, so the cost of evaluating
    the curve is independent of the number of rows.
    """
    bandwidth_template = (
        f"{SMOOTHING} * stddev_samp({{0}}) * pow(count(*), -0.2) AS {{0}}_bandwidth"
    )
    kde_params = {
        "n_rows": "{0}_count",
        "minimum": "{0}_min",
        "maximum": "{0}_max",
        "bandwidth": "{0}_bandwidth",
    }
    bin_index = expr(
        f"floor((value - minimum) / bandwidth * {_CELLS_PER_BANDWIDTH}) AS cell"
    )
    binned_df = (
        _with_global_aggregates(
            df.select(*RETURN_COLUMNS),
            RETURN_COLUMNS,
            *_MIN_MAX_TEMPLATES,
            bandwidth_template,
            "count(*) AS {0}_count",
        )
        .select(unpivot_columns("feature", RETURN_COLUMNS, value="{0}", **kde_params))
        .filter("minimum < maximum")
        .groupBy("feature", *kde_params, bin_index)
        .agg(*exprs("count(*) AS weight", "avg(value) AS centre"))
    )
    last_point = CURVE_POINTS - 1
    point_template = (
        f"(centre + {{0}} * bandwidth - minimum) / (maximum - minimum) * {last_point}"
    )
    lower_sql, upper_sql = format_each(
        point_template, (-_KERNEL_RADIUS, _KERNEL_RADIUS)
    )
    # The first bin covers the whole grid, so that points far from every value still get a row.
    grid_points_sql = f"""sequence(int(greatest(floor({lower_sql}), 0)),
        if(cell = 0, {last_point}, int(least(ceil({upper_sql}), {last_point}))))"""
    kernel_sql = (
        "exp(-0.5 * pow((x - centre) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    )
    return (
        binned_df.selectExpr("*", f"explode({grid_points_sql}) AS point")
        .selectExpr("*", f"{grid_x('point')} AS x")
        .groupBy("feature", "point", "x", "n_rows", "bandwidth")
        .agg(expr(f"sum(weight * {kernel_sql}) / n_rows AS density"))
    )


def scatter_counts(df: DataFrame) -> DataFrame:
    """Count rows and symbols per non-empty 2D bin of each explanatory return vs. the close return."""
    axes = ("close_r", *EXPLANATORY_RETURNS)
    bin_template = bin_of("{0}", "{0}_min", "{0}_max")
    feature_bins = unpivot_columns(
        "feature",
        EXPLANATORY_RETURNS,
        x_bin=bin_template,
        y_bin=bin_template.format("close_r"),
    )
    return (
        _with_global_aggregates(df.select("symbol", *axes), axes, *_MIN_MAX_TEMPLATES)
        .select("symbol", feature_bins)
        .groupBy("feature", "x_bin", "y_bin")
        .agg(*exprs("count(*) AS n_rows", "count(DISTINCT symbol) AS n_symbols"))
    )
