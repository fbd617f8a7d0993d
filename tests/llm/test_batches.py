import numpy as np
import pyarrow.compute as pc
import pytest

from barcast.llm.batches import map_columns
from tests.support import settings

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_batch_sizes(spark, batch_bytes):
    """Batch 3,000 texts of 1,000 bytes and return each row's ID and batch size in bytes, in order."""

    def compute_batch_size(texts):
        return [np.full(len(texts), pc.sum(pc.binary_length(texts)).as_py())]

    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "repeat('x', 1000) AS text"
    )
    return map_columns(
        df, ["text"], compute_batch_size, "size long", batch_bytes
    ).toPandas()


@pytest.mark.parametrize("transfer", ["10k", "64m"])
def test_batches_match_requested_size_regardless_of_arrow_batch_size(spark, transfer):
    with settings(spark, {ARROW_BATCH_BYTES_KEY: transfer}):
        batch_sizes = collect_batch_sizes(spark, 200_000)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == transfer
    assert list(batch_sizes["id"]) == list(range(3000))
    assert (
        150_000 < batch_sizes["size"].median() <= batch_sizes["size"].max() <= 201_000
    )


def test_arrow_batch_size_defaults_to_1_mib_when_unset(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    assert set(collect_batch_sizes(spark, 2**22)["size"]) == {3_000_000}
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == str(2**20)
