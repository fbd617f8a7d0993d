"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only DataFrame functions.

A row's shard depends only on its key and the shard count, so no lookup table is needed. When
shards are added, only the rows assigned to the new shards move.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from barcast.functions.columns import let
from barcast.llm.frames import unique_column_name
from barcast.settings import SEED, require_positive

# A key takes about ln(shards) jumps; the probability of needing 128 is far below 1 in 2^64.
_MAX_JUMPS = 128
# Approximate total number of blocks used to assign slots, with at least one per shard.
_NUM_BLOCKS = 2**16


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard for a bigint ``key``, read as unsigned, as defined in the paper."""
    require_positive(shards=shards)
    # Use decimals because the generator wraps at 2^64, where bigint would raise an overflow error.
    modulus = expr(f"{2**64}BD")
    multiplier = expr("2862933555777941757BD")

    def build_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(
            seed.cast("decimal(20,0)").alias("seed"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        def advance_state(seed: Column) -> Column:
            divisor = call_function("div", seed, lit(2**33)) + 1
            return build_state(
                seed, state.target, (state.target + 1) * (float(2**31) / divisor)
            )

        seed = (state.seed * multiplier + 1) % modulus
        return when(state.target < shards, let(seed, advance_state)).otherwise(state)

    initial_state = build_state(
        pmod(key.cast("decimal(20,0)"), modulus), lit(0), lit(0)
    )
    iterations = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    return aggregate(iterations, initial_state, jump).shard.cast("int")


def shard_for_key(key_col: str, shards: int) -> Column:
    """Return the shard for ``key_col``, which may be of any type. Null is a valid key."""
    return jump_hash(xxhash64(key_col), shards)


def assign_shards(
    df: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
    ranged: bool = False,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of ``id_col``, giving each shard a reproducible pseudorandom order.
    They are numbered within blocks of that hash, so no task sorts a whole shard, even if
    ``key_col`` is skewed. Rows with duplicate or null ids get consecutive slots, ordered by
    content hash.

    If ``ranged`` is true, the output is range-partitioned in shard and slot order. Computing the
    partition boundaries costs an extra scan but no extra shuffle.
    """
    blocks_per_shard = max(_NUM_BLOCKS // shards, 1)
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "before")
    sort_key = xxhash64(id_col, lit(SEED))
    sharded = df.drop("shard", "slot").withColumns(
        {
            "shard": shard_for_key(key_col, shards),
            block_col: pmod(sort_key, lit(blocks_per_shard)),
        }
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    block_sizes = sharded.groupBy("shard", block_col).count()
    offsets = block_sizes.select(
        "shard", block_col, (running_total - col("count")).alias(offset_col)
    )
    if ranged:
        # Safe to broadcast: there is one offset per block, regardless of the row count.
        sharded = sharded.repartitionByRange("shard", block_col)
        offsets = broadcast(offsets)
    content_hash = xxhash64(to_json(struct("*")))
    block_window = Window.partitionBy("shard", block_col).orderBy(
        sort_key, content_hash
    )
    with_slots = sharded.join(offsets, ["shard", block_col]).withColumn(
        "slot", col(offset_col) + row_number().over(block_window) - 1
    )
    return with_slots.drop(block_col, offset_col)


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
) -> DataFrame:
    """Write the output of ``assign_shards`` to ``path`` as Parquet and return the written data.

    Each shard is a ``shard=<number>`` directory that multiple tasks may write to; reading its files
    in name order yields rows in slot order. All rows are written, including nulls and duplicates.
    Empty shards have no directory. The write fails if ``path`` already exists.
    """
    sharded = assign_shards(df, shards, key_col, id_col, ranged=True)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = df.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.selectExpr("shard", "slot", "* EXCEPT (shard, slot)")


def find_reassigned_rows(
    df: DataFrame, old_shards: int, new_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move on resharding, with their old ``shard`` and new ``grown_shard``."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key_col, old_shards),
            "grown_shard": shard_for_key(key_col, new_shards),
        }
    )
    return sharded.filter("shard != grown_shard")
