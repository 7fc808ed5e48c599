"""Helpers for checkpointing, output directories, session settings and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 4 * 2**20

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session runs in local mode."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if shared_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cellmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. Use this instead of ``checkpoint`` in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and planning stalls, whereas a Parquet table reports its actual size.

    Readers buffer thousands of rows of a row group at once, so very wide rows need a small ``row_group_bytes``.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark, None, "stored")
    writer = (
        df.write.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for ``job_name`` under the shared directory."""
    return (
        out_dir
        or f"{get_shared_dir(spark).rstrip('/')}/cellmill/{job_name}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def with_default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless it is already set. Streams started inside the block keep the value.

    The setting is reference-counted, so threads can share it without blocking. The last one to exit unsets it.
    """
    key = (spark, name)
    with _SETTINGS_LOCK:
        uses_default = key in _SETTING_REF_COUNTS or spark.conf.get(name, None) is None
        if uses_default:
            spark.conf.set(name, value)
            _SETTING_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _SETTINGS_LOCK:
                _SETTING_REF_COUNTS[key] -= 1
                if not _SETTING_REF_COUNTS[key]:
                    del _SETTING_REF_COUNTS[key]
                    spark.conf.unset(name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since batches of wide rows use off-heap memory."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _MAX_ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    A job's reports and auxiliary tables rarely saturate a cluster, so running them sequentially wastes capacity.
    The actions inherit the caller's job group and tags, and are cancelled with it.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
