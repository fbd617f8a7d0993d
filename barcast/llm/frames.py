"""Shared DataFrame helpers for the text operators: row keys, materialization and salted joins.

Salts are hashed from each row's values, so partitioning is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from barcast.operators.skew import BROADCAST_BYTES, hint_sort_merge_join
from barcast.session import new_shared_path

WORD = r"[^\x20\x09-\x0D]+"

# Each key's salts are tracked in a bigint bitmask. Adaptive query execution can split any partition
# that is still skewed, because both sides of a salted join come directly from a shuffle.
_NUM_SALTS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return struct(
        col(id_column).alias("id"), xxhash64(*content_columns).alias("content")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared directory, and read it back.

    Shuffle files from the write are cleaned up immediately instead of at the next garbage collection.
    """
    spark = rows.sparkSession
    path = path or new_shared_path(spark, name)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(rows.schema).parquet(path)


def is_broadcastable(df: DataFrame, row_bytes: str) -> bool:
    """Check whether the sum of the SQL expression ``row_bytes`` is within the broadcast threshold."""
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: str) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise."""
    return (
        broadcast(df) if is_broadcastable(df, row_bytes) else hint_sort_merge_join(df)
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _replicate_per_salt(groups: DataFrame) -> DataFrame:
    salts_sql = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    return groups.withColumn("_salt", expr(f"explode({salts_sql})")).drop("_salts")


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, having: str = "true", **agg_exprs: str
) -> DataFrame:
    """Add the per-group SQL aggregates ``agg_exprs`` to each row, and filter groups by ``having``.

    This is a skew-tolerant equivalent of a window partitioned by ``key``. No task processes a whole
    group: rows are partially aggregated before the shuffle, and the results are joined back with a
    salt derived from ``spread_by``.
    """
    salted = _with_salt(rows, spread_by)
    aggregates = [expr(sql).alias(name) for name, sql in agg_exprs.items()]
    groups = salted.groupBy(key).agg(_salt_bitmask(), *aggregates).filter(having)
    return salted.join(_replicate_per_salt(groups), [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join skewed ``rows`` to ``lookup``, replicating ``lookup`` only for the salts in use."""
    salted = _with_salt(rows, spread_by)
    matched = (
        salted.groupBy(key).agg(_salt_bitmask()).join(hint_sort_merge_join(lookup), key)
    )
    return salted.join(
        hint_sort_merge_join(_replicate_per_salt(matched)), [key, "_salt"]
    ).drop("_salt")
