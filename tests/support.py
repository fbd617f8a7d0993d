"""Test helpers for writing input tables, querying them with DuckDB, and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from barcast.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,6)": pa.decimal128(15, 6),
}


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples using the schema of the named input table."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_for_comparison(table):
    """Sort by non-float columns first so that rounding errors cannot reorder the rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _assert_same_column(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-12, err_msg=name
        )
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        raise AssertionError(
            f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
        )


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def collect_sorted_tuples(df, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def all_finite(values):
    return all(math.isfinite(value) for value in values)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def read_json_lines(directory):
    """Read the records from all JSON Lines files under the directory, recursively."""
    files = Path(directory).rglob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
