"""Run streaming queries that write their data and checkpoints under one output directory."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberbook.sources.files import Location
from emberbook.sources.sinks import BatchOutput
from emberbook.workspace import cached, run_concurrently

# Results include arbitrarily late messages, so state cannot be evicted and must stay off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    A micro-batch is replayed if the job stops mid-batch, so ``handle`` must be idempotent.
    """

    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"


def fan_out(
    name: str,
    stream_df: DataFrame,
    build_outputs: Callable[[DataFrame], list[BatchOutput]],
    output: Location,
) -> Flow:
    """Build a flow that caches each micro-batch and writes multiple outputs from it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_all(build_outputs(batch_df), output, batch_id)

    return Flow(name, stream_df, process_batch)


def write_all(sinks: list[BatchOutput], output: Location, batch_id: int) -> None:
    run_concurrently(
        output.spark, [partial(sink.write, output, batch_id) for sink in sinks]
    )


def run_flows(output: Location, poll_seconds: int | None, *flows: Flow) -> None:
    """Process all available data and return, or run until stopped if ``poll_seconds`` is set."""
    queries: list[StreamingQuery] = []
    try:
        with _with_default_settings(output.spark, STATE_SETTINGS):
            queries.extend(_start(flow, output, poll_seconds) for flow in flows)
        # Poll each query in turn so that a failure in any of them is raised.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start(flow: Flow, output: Location, poll_seconds: int | None) -> StreamingQuery:
    writer = (
        flow.stream.writeStream.outputMode(flow.output_mode)
        .option("checkpointLocation", (output / "_checkpoints" / flow.name).path)
        .foreachBatch(flow.handle)
    )
    if poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{poll_seconds} seconds").start()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
