"""Shared pieces of the stream jobs: event time for watermarks and running to completion."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKS_DB_CONF = "spark.sql.streaming.stateStore.rocksdb"
VERSIONS_IN_MEMORY = "spark.sql.streaming.maxBatchesToRetainInMemory"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Streams started within have these settings. A query keeps those it began with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB, not in memory, and don't look up each key again to count them."""
    return _settings(spark, {STATE_STORE: ROCKS_DB, f"{ROCKS_DB_CONF}.trackTotalNumberOfRows": "false", f"{ROCKS_DB_CONF}.changelogCheckpointing.enabled": "true"})


def one_state_version_in_memory(spark: SparkSession):
    """Streams started within keep only the latest version of their state in memory. A task that runs again reads the one before from its files."""
    return _settings(spark, {VERSIONS_IN_MEMORY: "1"})


def one_state_task_per_core(spark: SparkSession):
    """Streams started within deal their state to no more tasks than run at once, as each starts Python anew, which takes longer than its rows."""
    return _settings(spark, {PARTITIONS: str(min(int(spark.conf.get(PARTITIONS)), max(2, spark.sparkContext.defaultParallelism)))})


def event_time(ntz_col: str) -> Column:
    """A zone-less UTC wall-clock time as an instant (watermarks need TIMESTAMP), independent of
    the session time zone."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {ntz_col})"))


def wall_clock(instant: Column) -> Column:
    """Inverse of ``event_time``: the instant back as a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def to_millis(ntz_col: str) -> Column:
    return F.expr(f"timestampdiff(MILLISECOND, {_EPOCH_NTZ}, {ntz_col})")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
