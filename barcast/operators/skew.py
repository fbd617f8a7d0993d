"""Skew-resistant joins and window operations for data with hot keys.

Salts and range boundaries are deterministic and independent of row order, so a retried task assigns
each row to the same partition. Every broadcast is either size-checked first or capped at a fixed
row count. The caps only affect load balancing: results are exact for all keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lag,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from barcast.functions.columns import count_sorted
from barcast.session import checkpoint
from barcast.settings import SEED

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 10_000
MAX_RANGE_BOUNDARIES = 1024
_SAMPLED_PER_HOT_KEY = 200


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame with large arrays or strings.

    Spark estimates an array as one element and a string as a few bytes, so it would otherwise
    broadcast DataFrames that are far too large.
    """
    return df.hint("merge")


def has_hot_key(
    rows: DataFrame, key: Sequence[Column | str], limit: int = HOT_KEY_ROWS
) -> bool:
    """Estimate from a sample whether any key approaches ``limit`` rows. Only affects the plan."""
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / limit)
    counts = rows.sample(fraction, SEED).groupBy(*key).count()
    return not counts.filter(f"count > {fraction * limit / 2}").isEmpty()


def lookup(
    rows: DataFrame,
    answers: DataFrame,
    key: Sequence[str],
    row_id: str,
    rows_per_salt: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``rows`` to the lookup table ``answers``, salting any hot keys.

    ``answers`` must be unique per ``key``. A hot key's rows are hashed by ``row_id`` into as many
    salt buckets as needed, and its lookup row is replicated to each. Other keys join as usual.
    """
    if not has_hot_key(rows, key, rows_per_salt):
        return rows.join(answers, list(key), "left")
    key_hash = xxhash64(*key).alias("_key")
    frequent_keys = rows.groupBy(key_hash).count().filter(f"count > {rows_per_salt}")
    hot_keys = frequent_keys.orderBy(desc("count"), "_key").limit(MAX_HOT_KEYS)
    salt_counts = broadcast(
        hot_keys.selectExpr("_key", f"ceil(count / {rows_per_salt}) AS _salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.select("*", key_hash).join(salt_counts, "_key", "left")
        return joined.selectExpr(*df.columns, f"{salt_expr} AS _salt")

    salted = add_salt(rows, f"pmod(xxhash64({row_id}), coalesce(_salts, 1))")
    replicated = add_salt(answers, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted.join(hint_sort_merge_join(replicated), [*key, "_salt"], "left").drop(
        "_salt"
    )


def with_membership(
    rows: DataFrame, members: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the string ``key`` exists in ``members``.

    ``members`` must be unique per ``key``. It is broadcast if its measured size is small enough;
    otherwise a salted join runs once and is checkpointed. Either way, the result is cheap to reuse.
    Salting by input partition ID also distributes exact duplicate rows.
    """
    member_flags = members.selectExpr(key, f"true AS {flag}")
    size_bytes = member_flags.selectExpr(
        f"coalesce(sum(octet_length({key}) + 32), 0)"
    ).first()[0]
    if size_bytes <= BROADCAST_BYTES:
        joined = rows.join(broadcast(member_flags), key, "left")
    else:
        joined = checkpoint(lookup(rows, member_flags, [key], "spark_partition_id()"))
    return joined.selectExpr(*rows.columns, f"{flag} IS NOT NULL AS {flag}")


def _cuts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return sorted ``_place`` range boundaries per key from a bounded, uniform sample of all rows.

    Each key gets boundaries in proportion to its share of the rows, so most keys get none.
    """
    shuffled = df.select(*key, "_place").orderBy(
        xxhash64(*key, "_place"), *key, "_place"
    )
    boundaries = sort_array(collect_list("_place")).alias("_cuts")
    return shuffled.limit(MAX_RANGE_BOUNDARIES).groupBy(*key).agg(boundaries)


def _block() -> Column:
    return count_sorted("_cuts", "< _place", at_most=MAX_RANGE_BOUNDARIES)


def with_previous(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the preceding row with the same key.

    Rows with equal ``key`` and ``order`` values must be exact duplicates and are deduplicated. Each
    key is sorted in a single task, so use ``with_previous_in_blocks`` when ``has_hot_key`` is true.
    """
    key_window = Window.partitionBy(*key).orderBy(*order)
    sort_key = struct(*order)
    lagged = rows.select(
        "*",
        lag(struct(*columns)).over(key_window).alias("previous"),
        lag(sort_key).over(key_window).eqNullSafe(sort_key).alias("_is_copy"),
    )
    return lagged.filter("NOT _is_copy").drop("_is_copy")


def with_previous_in_blocks(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``with_previous``, but range-partition large keys into blocks sorted in parallel.

    Each boundary row ends one block and is replicated to the next to supply its first lag value.
    """
    keyed = rows.distinct().withColumn("_place", struct(*order))
    with_boundaries = keyed.join(broadcast(_cuts(keyed, key)), list(key), "left")
    block_ids = (
        "explode(if(get(_cuts, _home) = _place, array(_home, _home + 1), array(_home)))"
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    return (
        with_boundaries.withColumn("_home", _block())
        .selectExpr(*rows.columns, "_home", f"{block_ids} AS _block")
        .withColumn("previous", lag(struct(*columns)).over(block_window))
        .filter("_block = _home")
        .select(*rows.columns, "previous")
    )


def with_global_rank(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` by the unique sort key ``order``, avoiding a single-partition sort.

    ``rows`` is evaluated several times and must be deterministic; checkpoint it if it contains
    floating-point sums.
    """
    keyed = rows.withColumn("_place", struct(*order))
    with_blocks = keyed.withColumn("_cuts", _cuts(keyed, []).scalar()).withColumn(
        "_block", _block()
    )
    block_sizes = with_blocks.groupBy("_block").count()
    offsets = block_sizes.selectExpr(
        "_block", "sum(count) OVER (ORDER BY _block) - count AS _before"
    )
    rank_in_block = row_number().over(Window.partitionBy("_block").orderBy(*order))
    rank = (col("_before") + rank_in_block).cast("int").alias("rank")
    return with_blocks.join(broadcast(offsets), "_block").select(*rows.columns, rank)
