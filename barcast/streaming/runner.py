"""Run a loader on the files of a landing table as they arrive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barcast.schemas import SCHEMAS
from barcast.store.market import MarketStore

# By default Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    Attributes:
        interval: poll for new files at this interval (``"5 minutes"``) until stopped. If None,
            process the available files and then stop, which suits scheduled runs.
        files_per_batch: maximum files per micro-batch; the rest are deferred to later batches.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


def run_stream(
    store: MarketStore,
    name: str,
    data_dir: str,
    source: str,
    load_batch: Callable[[DataFrame], object],
    config: TriggerConfig,
    on_caught_up: Callable[[], object] | None = None,
) -> None:
    """Pass each micro-batch of the landing table ``source`` to ``load_batch`` until the stream ends.

    Progress is checkpointed in the store under ``name``, so a new run on the same store resumes
    where the last one stopped. It may replay the in-flight batch; ``load_batch`` must be idempotent.

    Files are batched by modification time, which may not match record order. Work that needs all
    files received so far belongs in ``on_caught_up``, which runs once the backlog is processed.
    If it is combined with a trigger interval, every batch reads all available files.
    """
    reader = store.spark.readStream.schema(SCHEMAS[source]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    catch_up_each_batch = on_caught_up and config.interval
    if not catch_up_each_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)

    def process_batch(batch: DataFrame, _: int) -> None:
        load_batch(batch)
        if catch_up_each_batch:
            on_caught_up()

    # A glob pattern lets the path match either a single file or a directory.
    stream_df = reader.parquet(f"{data_dir}/{{{source}.parquet}}")
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if on_caught_up:
        on_caught_up()
