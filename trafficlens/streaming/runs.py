"""Helpers to start streaming jobs and to run them until they have caught up
with their source."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A micro-batch then stores only what it changed in the state, not all its files.
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within this block keep their state on the executors'
    disks rather than in their memory, unless the session names a state store
    itself. A stream that resumes goes on with the store it began with."""
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    spark.conf.set(CHANGES_ONLY, "true")
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)
        spark.conf.unset(CHANGES_ONLY)


def await_all(*queries) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish,
    re-raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
