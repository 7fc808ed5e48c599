"""An append-only commit log for outputs that change over time and must survive a crash at any point.

Each commit is written to its own directory and becomes visible only once its empty marker file exists.
Commits are never moved, overwritten or deleted, so this is safe on object stores, and readers never
see partial writes. A ledger supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.joins import (
    broadcast_if_small,
    compute_table_stats,
    upsert_rows,
)
from cellmill.sources.paths import create_file, list_names
from cellmill.sources.tables import empty_table
from cellmill.workspace import checkpoint

_COMMIT_MARKERS_DIR = "_commits"


def file_fingerprint(tables: Mapping[str, DataFrame]) -> tuple[int, int | None]:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads no data columns."""
    if not tables:
        return 0, None
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    ]
    file_hash_dfs = (
        df.select(F.xxhash64(F.lit(name), *metadata_cols).alias("file"))
        for name, df in tables.items()
    )
    return tuple(
        reduce(DataFrame.union, file_hash_dfs)
        .distinct()
        .agg(F.count("*"), F.bit_xor("file"))
        .first()
    )


def stage_label(stage: str, *dependencies: object) -> str:
    """Build a ``commit_once`` label so that a stage is reused only while its dependencies are unchanged."""
    return f"{stage}-{hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]}"


@dataclass(frozen=True, order=True)
class Commit:
    """A ledger entry with its 1-based sequence number, label and data directory."""

    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        """The directory name relative to the ledger, which stays valid if the ledger is moved."""
        return self.path.rpartition("/")[2]


class Ledger:
    """The ordered ``commits`` under ``path``: those completed before it was opened, plus those it has made since.

    Uncommitted directories left by an interrupted job are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = sorted(
            map(self._parse, list_names(spark, f"{self.path}/{_COMMIT_MARKERS_DIR}"))
        )

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, if any."""
        return next((commit for commit in self.commits if commit.label == label), None)

    def newest(self, label_prefix: str) -> Commit | None:
        """Return the latest completed commit whose label starts with ``label_prefix``, if any."""
        return next(
            (
                commit
                for commit in reversed(self.commits)
                if commit.label.startswith(label_prefix)
            ),
            None,
        )

    def since(self, label_prefix: str) -> list[Commit]:
        """Return the latest commit matching ``label_prefix`` and all later ones, or an empty list if none matches."""
        start_commit = self.newest(label_prefix)
        return [
            commit for commit in self.commits if start_commit and commit >= start_commit
        ]

    def commit(self, label: str, write_fn: Callable[[Commit], object]) -> Commit:
        """Call ``write_fn`` to populate a new directory, and mark it as committed only on success."""
        dir_name = f"{len(self.commits) + 1:08d}.{uuid.uuid4().hex[:8]}.{label}"
        commit = self._parse(dir_name)
        write_fn(commit)
        if len(self.commits) >= commit.number:
            raise RuntimeError(
                f"Another change was committed to {self.path} while {label!r} was being written."
            )
        create_file(self.spark, f"{self.path}/{_COMMIT_MARKERS_DIR}/{dir_name}")
        self.commits.append(commit)
        return commit

    def commit_once(self, label: str, write_fn: Callable[[Commit], object]) -> Commit:
        """Return the completed commit with this label, creating it if it does not exist."""
        return self.find(label) or self.commit(label, write_fn)

    def read(
        self, table_name: str, schema: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read a Parquet table from the given commits, or from all commits by default."""
        paths = [
            f"{commit.path}/{table_name}"
            for commit in (self.commits if commits is None else commits)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _parse(self, dir_name: str) -> Commit:
        number, _, label = dir_name.split(".", 2)
        return Commit(int(number), label, f"{self.path}/{dir_name}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in a ledger, upserted by key. Every commit must upsert into it.

    A commit stores only its changed rows, and reads return the latest version of each key. To bound the read
    cost, every ``snapshot_every``-th commit stores a full snapshot.
    """

    ledger: Ledger
    name: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 16

    def upsert(self, commit: Commit, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, as part of an in-progress commit."""
        if commit.number % self.snapshot_every == 0:
            df = upsert_rows(self.read(), checkpoint(df), self.key)
        versioned_df = df.withColumn("_commit", F.lit(commit.number))
        versioned_df.sortWithinPartitions(self.key[0]).write.parquet(
            f"{commit.path}/{self.name}"
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally semi-joined to the key columns present in ``matching``."""
        commits = self.ledger.commits
        last_snapshot = len(commits) - len(commits) % self.snapshot_every
        active_commits = [
            commit for commit in commits if commit.number >= last_snapshot
        ]
        versions_df = self.ledger.read(
            self.name, f"{self.schema}, _commit int", active_commits
        )
        columns = versions_df.columns[:-1]
        if matching is not None and active_commits:
            versions_df = _semi_join_with_pruning(
                versions_df,
                matching.select(*(c for c in self.key if c in matching.columns)),
            )
        if len(active_commits) > 1:
            latest_row = F.max_by(
                F.struct(*(c for c in columns if c not in self.key)), "_commit"
            )
            versions_df = (
                versions_df.groupBy(*self.key)
                .agg(latest_row.alias("_row"))
                .select(*self.key, "_row.*")
            )
        return versions_df.select(*columns)


def _semi_join_with_pruning(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join with a range filter on the leading key, so that Parquet can skip pages of other runs or samples."""
    leading_key = F.col(keys_df.columns[0])
    stats = compute_table_stats(
        keys_df, lowest=F.min(leading_key), highest=F.max(leading_key)
    )
    pruned_df = df.filter(leading_key.between(stats.lowest, stats.highest))
    return pruned_df.join(
        broadcast_if_small(keys_df, stats.n_bytes), keys_df.columns, "left_semi"
    )
