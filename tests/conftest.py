"""Shared fixtures for Spark sessions, data directories and job runs."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cellmill.operators.joins import BROADCAST_LIMIT_SETTING
from cellmill.session import build_session
from tests.awkward import EdgeCaseDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large-table query plans by disabling broadcasts and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples_root() -> str:
    """Return the root directory of the realistic datasets. If it is unset, only tests that build their own input run."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_dir(samples_root: str) -> str:
    return f"{samples_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@dataclass(frozen=True)
class Finished:
    """A job's collected result and its output directory."""

    result: pa.Table
    out: Path


class JobRunner:
    """Caches one run per job, session and data directory. Query planning dominates small jobs, so they run concurrently."""

    def __init__(self, pool: ThreadPoolExecutor, output_root: Path) -> None:
        self._pool, self._scratch = pool, output_root
        self._started: dict[tuple, Future[Finished]] = {}

    def start(
        self, job: Callable, spark: SparkSession, data_dir: str
    ) -> Future[Finished]:
        key = (job, spark, data_dir)
        if key not in self._started:
            out_dir = self._scratch / f"{job.__name__}-{len(self._started)}"
            options = (
                {"out_dir": str(out_dir)}
                if "out_dir" in inspect.signature(job).parameters
                else {}
            )
            self._started[key] = self._pool.submit(
                lambda: Finished(job(spark, data_dir, **options).toArrow(), out_dir)
            )
        return self._started[key]

    def __call__(self, job: Callable, spark: SparkSession, data_dir: str) -> Finished:
        return self.start(job, spark, data_dir).result()


@pytest.fixture(scope="session")
def run(tmp_path_factory: pytest.TempPathFactory) -> Iterator[JobRunner]:
    pool = ThreadPoolExecutor(max_workers=5)
    yield JobRunner(pool, tmp_path_factory.mktemp("jobs"))
    pool.shutdown(cancel_futures=True)
