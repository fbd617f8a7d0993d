"""Walk-forward next-day regression per symbol, refitted monthly on an expanding window.

History is scanned only once: each month is aggregated into cross-products, whose cumulative sums
give the normal equations for every refit.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barcast.functions.columns import exprs
from barcast.functions.prices import array_mean
from barcast.models.interface import to_matrix
from barcast.operators.baseline import with_baseline
from barcast.operators.series import SYMBOL_SERIES
from barcast.schemas import RETURN_COLUMNS

_TERMS = ("1D", *RETURN_COLUMNS, "target")
_PRODUCTS = [
    f"{left} * {right}" for left, right in combinations_with_replacement(_TERMS, 2)
]
# With all terms scaled to unit norm, eigenvalues below this threshold are rounding error.
_RANK_TOLERANCE = 1e-13


def _least_norm_coefficients(sums: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares solution for each row of summed ``_PRODUCTS``."""
    row_idx, col_idx = np.triu_indices(len(_TERMS))
    products = np.empty((len(sums), len(_TERMS), len(_TERMS)))
    products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = sums
    gram = products[:, :-1, :-1]
    moments = products[:, :-1, -1:]
    norms = np.sqrt(np.diagonal(gram, axis1=1, axis2=2))[:, :, None]
    scale = 1 / np.where(norms > 0, norms, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scale * scale.swapaxes(1, 2))
    basis = scale * eigenvectors
    in_null_space = (eigenvalues <= _RANK_TOLERANCE)[:, None, :]
    weighted_basis = basis / np.where(in_null_space, np.inf, eigenvalues[:, None, :])
    solution = weighted_basis @ basis.swapaxes(1, 2) @ moments
    null_basis = basis * in_null_space
    return (solution - null_basis @ np.linalg.pinv(null_basis) @ solution)[:, :, 0]


def evaluate_monthly_refits(
    valid_bars: DataFrame, min_examples: int, lookback: int
) -> DataFrame:
    """Compute model and baseline MAE for each symbol and month with enough prior examples.

    An example pairs a valid bar's five returns with the next valid bar's close return, and is
    assigned to the month of that next bar.
    """

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        coefficients = _least_norm_coefficients(to_matrix(sums, len(_PRODUCTS)))
        return pa.array(coefficients.tolist(), pa.list_(pa.float64()))

    examples = with_baseline(valid_bars, lookback).selectExpr(
        "*",
        f"lead(close_r) {SYMBOL_SERIES.by_date} AS target",
        f"trunc(lead(date) {SYMBOL_SERIES.by_date}, 'month') AS month_start",
    )
    monthly_stats = (
        examples.filter("target IS NOT NULL")
        .groupBy("symbol", "month_start")
        .agg(
            *exprs(
                "count(*) AS n_test",
                "avg(abs(target - naive)) AS naive_mae",
                f"collect_list(array({', '.join(_TERMS)})) AS examples",
                *(
                    f"sum({product}) AS sum_{index}"
                    for index, product in enumerate(_PRODUCTS)
                ),
            )
        )
    )
    prior_months_window = """OVER (PARTITION BY symbol ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    sums_sql = ", ".join(
        f"sum(sum_{index}) {prior_months_window}" for index in range(len(_PRODUCTS))
    )
    n_inputs = len(_TERMS) - 1
    prediction_sql = " + ".join(
        f"coefficients[{index}] * example[{index}]" for index in range(n_inputs)
    )
    mae = array_mean(
        f"transform(examples, example -> abs(example[{n_inputs}] - ({prediction_sql})))"
    )
    return (
        monthly_stats.selectExpr(
            "*",
            f"sum(n_test) {prior_months_window} AS n_train",
            f"array({sums_sql}) AS sums",
        )
        .filter(f"n_train >= {min_examples}")
        .withColumn("coefficients", solve("sums"))
        .select(
            "symbol", "month_start", "n_train", "n_test", mae.alias("mae"), "naive_mae"
        )
    )
