"""Incremental refresh of per-run reads and count matrices, reprocessing only the runs whose inputs have changed."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import cache, partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.changes import (
    DIGEST_COLUMNS,
    READ_INPUT_COLUMNS,
    detect_run_changes,
    content_digest,
    compute_run_digests,
    file_digests,
    compute_line_digests,
    sum_digests,
)
from cellmill.operators.demux import SAMPLE
from cellmill.operators.joins import lookup_join
from cellmill.operators.runs import with_launch_defaults
from cellmill.plans.basecalls import READS_SCHEMA, demux_module
from cellmill.plans.fastq import PAIRED_SCHEMA, pair_reads
from cellmill.plans.inputs import Inputs
from cellmill.plans.quantify import (
    COUNTS_SCHEMA,
    Modes,
    checked_modes,
    library_reads,
    load_counts,
    quantify_module,
)
from cellmill.protocol import UNDETERMINED, Protocol
from cellmill.sources.fastq import label_files, filter_read_file_lines
from cellmill.sources.folders import read_parquet, write_delimited, write_parquet
from cellmill.sources.ledger import Commit, Ledger, stage_label
from cellmill.sources.tables import empty_table
from cellmill.workspace import checkpoint, run_concurrently

_RUNS_SCHEMA = f"""
    run_id string, {", ".join(f"{digest} string" for digest in DIGEST_COLUMNS)},
    reads_in string, counts_in string, stored_by int"""
_DIGESTS_SCHEMA = "source bigint, run_id string, digest bigint"


class IncrementalRunStore(ABC):
    """Base class for a directory that stores the reads and count matrices of every run in one raw input table.

    Each commit to the ``results`` ledger contains the ``reads`` and ``quantify_module`` output for a batch of runs,
    plus a ``runs`` table that records every run's input digests and the commits holding its current output. Each run
    is therefore updated atomically, even if a refresh is interrupted. Replaced output is no longer read but remains
    on disk; see ``superseded``. Concurrent refreshes of the same store are not supported.
    """

    _raw_table: str
    _reads_schema: str

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark = spark
        self._results, self._digests, self._starts = (
            Ledger(spark, f"{store_dir}/{name}")
            for name in ("results", "file_digests", "starts")
        )

    def refresh(
        self,
        inputs: Inputs,
        mode: Modes = "Uniform",
        protocol: Protocol = Protocol(),
        runs_per_commit: int = 50,
    ) -> DataFrame:
        """Synchronise the store with ``inputs`` and return the ``change`` detected for each run.

        Reads and counts are recomputed for 'new' runs and for runs whose 'files', 'sheet' or 'parameters' changed. A
        change to the whitelist, genome, annotation, mode or protocol is reported as 'targets', and every run is
        recounted from its stored reads. Runs that no longer have raw data are 'withdrawn'. Each refresh saves this
        report under ``starts``. An interruption loses only the current batch of ``runs_per_commit`` runs, and the
        next refresh resumes from there.
        """
        modes = checked_modes(mode)
        get_targets = cache(inputs.targets)
        digests, targets_digest = run_concurrently(
            self._spark,
            lambda: self._current_digests(inputs),
            lambda: stage_label(
                "targets", inputs.describe_targets(content_digest), modes, protocol
            ),
        )
        input_runs = self._describe(digests, inputs, protocol).withColumn(
            "targets", F.lit(targets_digest)
        )
        changes = checkpoint(detect_run_changes(input_runs, self.runs()))
        report = changes.select("run_id", "change")
        start_commit = self._starts.commit(
            "start", lambda commit: write_delimited(report, f"{commit.path}/changes")
        )

        def write_reads(run_ids: list[str], out: str) -> None:
            run_filter = F.col("run_id").isin(run_ids)
            raw = inputs.table(self._raw_table).filter(
                _source_file_id().isin(
                    _collect_source_file_ids(digests.filter(run_filter))
                )
            )
            self._write_reads(raw, run_filter, inputs, protocol, out)

        def write_counts(reads: DataFrame, out: str) -> None:
            quantify_module(
                self._library_reads(reads, protocol),
                get_targets(),
                out,
                modes,
                protocol,
            )

        planned_runs = changes.withColumn("stored_by", F.lit(start_commit.number))
        for batch in batched(
            sorted(report.filter("change != 'unchanged'").collect()), runs_per_commit
        ):
            self._results.commit(
                "runs",
                partial(
                    self._redo, dict(batch), planned_runs, write_reads, write_counts
                ),
            )
        return report

    def runs(self) -> DataFrame:
        """Return each run's digests, output directories under ``results`` and last refresh number (``stored_by``)."""
        return self._results.read("runs", _RUNS_SCHEMA, self._results.commits[-1:])

    def reads(self) -> DataFrame:
        """Return the current reads of all runs."""
        return self._reads_of(self.runs())

    def counts(self) -> DataFrame:
        """Return the current molecule counts per library, cell and gene for all quantified runs."""
        return self._gather(
            self.runs(), "counts_in", partial(load_counts, self._spark), COUNTS_SCHEMA
        )

    def superseded(self) -> list[str]:
        """Return the commit directories that hold no current output and are safe to clean up."""
        folders = (
            self.runs().select(F.explode(F.array("reads_in", "counts_in"))).distinct()
        )
        in_use = {folder for (folder,) in folders.collect()}
        return [
            commit.path
            for commit in self._results.commits[:-1]
            if commit.name not in in_use
        ]

    @abstractmethod
    def _digest(self, raw: DataFrame) -> DataFrame:
        """Return ``source``, ``run_id`` and ``digest`` for the files in the given raw table rows."""

    @abstractmethod
    def _describe(
        self, digests: DataFrame, inputs: Inputs, protocol: Protocol
    ) -> DataFrame:
        """Return the ``READ_INPUT_COLUMNS`` digests and the ``is_counted`` flag for each run in ``digests``."""

    @abstractmethod
    def _write_reads(
        self,
        raw: DataFrame,
        run_filter: Column,
        inputs: Inputs,
        protocol: Protocol,
        out: str,
    ) -> None:
        """Write ``reads`` for the runs matching ``run_filter``, partitioned by run, project and sample."""

    @abstractmethod
    def _library_reads(self, reads: DataFrame, protocol: Protocol) -> DataFrame:
        """Convert stored reads to the input format of ``quantify_module``."""

    def _current_digests(self, inputs: Inputs) -> DataFrame:
        """Return the digests of all raw data, each with the ID of its ``source`` Parquet file.

        Digests are persisted between refreshes, so only new or rewritten Parquet files are scanned.
        """
        current_files = checkpoint(
            inputs.files(self._raw_table).select(_source_file_id().alias("source"))
        )
        known_files = (
            self._digests.read("digests", _DIGESTS_SCHEMA).select("source").distinct()
        )
        new_files = current_files.join(known_files, "source", "left_anti")
        if file_ids := _collect_source_file_ids(new_files):
            raw = (
                inputs.table(self._raw_table)
                .withColumn("source", _source_file_id())
                .filter(F.col("source").isin(file_ids))
            )
            # Add a placeholder row with a null run_id so empty Parquet files are not treated as new on every refresh.
            digests = self._digest(raw).unionByName(new_files, allowMissingColumns=True)
            self._digests.commit(
                "digests",
                lambda commit: write_parquet(digests, f"{commit.path}/digests"),
            )
        return lookup_join(
            self._digests.read("digests", _DIGESTS_SCHEMA).dropna(),
            current_files,
            ["source"],
            "left_semi",
        )

    def _redo(
        self,
        batch: Mapping[str, str],
        planned_runs: DataFrame,
        write_reads: Callable[[list[str], str], None],
        count: Callable[[DataFrame, str], None],
        commit: Commit,
    ) -> None:
        """Recompute stale output for ``batch`` (run ID to change type) and write the updated ``runs`` table."""
        run_id = F.col("run_id")
        commit_name = F.lit(commit.name)
        if ids_to_read := [
            run
            for run, change in batch.items()
            if change in ("new", *READ_INPUT_COLUMNS)
        ]:
            write_reads(ids_to_read, commit.path)

        updated_runs = checkpoint(
            planned_runs.filter(run_id.isin(*batch) & (F.col("change") != "withdrawn"))
            .withColumn(
                "reads_in",
                F.when(run_id.isin(ids_to_read), commit_name).otherwise(
                    F.col("stored.reads_in")
                ),
            )
            .withColumn("counts_in", F.when(F.col("is_counted"), commit_name))
            .select(self.runs().columns)
        )
        runs_to_count = updated_runs.filter("counts_in is not null")
        if not runs_to_count.isEmpty():
            count(self._reads_of(runs_to_count), commit.path)
        write_parquet(
            self.runs()
            .filter(~run_id.isin(*batch))
            .union(updated_runs)
            .hint("rebalance"),
            f"{commit.path}/runs",
        )

    def _reads_of(self, runs: DataFrame) -> DataFrame:
        def load_reads(folder: str) -> DataFrame:
            return read_parquet(
                self._spark, f"{folder}/reads", self._reads_schema, SAMPLE
            )

        return self._gather(runs, "reads_in", load_reads, self._reads_schema)

    def _gather(
        self, runs: DataFrame, home: str, load: Callable[[str], DataFrame], schema: str
    ) -> DataFrame:
        """Load each run's rows from the commit directory named in column ``home`` and union the results."""
        ids_by_folder = (
            runs.filter(F.col(home).isNotNull())
            .groupBy(home)
            .agg(F.collect_list("run_id"))
            .collect()
        )
        dfs = [
            load(f"{self._results.path}/{folder}").filter(F.col("run_id").isin(ids))
            for folder, ids in ids_by_folder
        ]
        return reduce(DataFrame.union, dfs) if dfs else empty_table(self._spark, schema)


class RunStore(IncrementalRunStore):
    """Incremental store for runs with base calls, including all ``demux_module`` output.

    Reads match ``demux_run`` and counts match ``complete_run``, so only 'complete' runs have counts.
    """

    _raw_table, _reads_schema = "basecall_files", READS_SCHEMA

    def _digest(self, raw: DataFrame) -> DataFrame:
        return file_digests(raw, "source")

    def _describe(
        self, digests: DataFrame, inputs: Inputs, protocol: Protocol
    ) -> DataFrame:
        runs = inputs.table("sequencing_runs")
        count_flags = with_launch_defaults(runs).selectExpr(
            "run_id", "run_module = 'complete' as is_counted"
        )
        return compute_run_digests(digests, runs, inputs.table("sample_manifest")).join(
            count_flags, "run_id", "left"
        )

    def _write_reads(
        self,
        raw: DataFrame,
        run_filter: Column,
        inputs: Inputs,
        protocol: Protocol,
        out: str,
    ) -> None:
        tables = raw, inputs.table("sequencing_runs"), inputs.table("sample_manifest")
        demux_module(*(table.filter(run_filter) for table in tables), out)

    def _library_reads(self, reads: DataFrame, protocol: Protocol) -> DataFrame:
        return library_reads(reads, protocol)


class FastqRunStore(IncrementalRunStore):
    """Incremental store for runs delivered as FASTQ files, including their malformed records and orphan reads.

    Reads match ``merge_fastq_mates`` and counts match ``quantify_fastq``, so sample sheets and launch parameters are
    not required. A run's 'files' digest covers its read files, excluding index and log files, and its 'parameters'
    digest covers how the barcode read is assembled. Duplicate lines are counted once, but mark their run as changed.
    All data is stored in the ``fastq`` subdirectory, so the store can share a directory with a ``RunStore``.
    """

    _raw_table, _reads_schema = "fastq_lines", PAIRED_SCHEMA

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        super().__init__(spark, f"{store_dir}/fastq")

    def _digest(self, raw: DataFrame) -> DataFrame:
        return label_files(
            compute_line_digests(filter_read_file_lines(raw), "source")
        ).select("source", "run_id", "digest")

    def _describe(
        self, digests: DataFrame, inputs: Inputs, protocol: Protocol
    ) -> DataFrame:
        layout_label = stage_label(
            "halves", protocol.barcodes.halves, protocol.barcodes.reversed_halves
        )
        constants = {
            "sheet": F.lit(None).cast("string"),
            "parameters": F.lit(layout_label),
            "is_counted": F.lit(True),
        }
        return (
            sum_digests(digests, "run_id")
            .select("run_id", F.hex("digest").alias("files"))
            .withColumns(constants)
        )

    def _write_reads(
        self,
        raw: DataFrame,
        run_filter: Column,
        inputs: Inputs,
        protocol: Protocol,
        out: str,
    ) -> None:
        lines = raw.withColumn("run_id", F.substring_index("file_path", "/", 1)).filter(
            run_filter
        )
        write_parquet(pair_reads(lines, out, protocol.barcodes), f"{out}/reads", SAMPLE)

    def _library_reads(self, reads: DataFrame, protocol: Protocol) -> DataFrame:
        return reads.filter(F.col("project_id") != UNDETERMINED)


def _source_file_id() -> Column:
    """Return a hash identifying the version of a row's source Parquet file. Filtering on it prunes other files."""
    return F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )


def _collect_source_file_ids(df: DataFrame) -> list[int]:
    """Collect one ID per Parquet file. This takes less driver memory than planning a scan of the same files."""
    return [file_id for (file_id,) in df.select("source").distinct().collect()]
