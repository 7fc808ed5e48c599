"""Access to the input tables in a data directory and to intermediate results shared by many jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import barcode_read_columns, has_usable_tags
from cellmill.operators.cells import (
    CELL_KEY,
    compute_barcode_totals,
    call_cells_by_threshold,
)
from cellmill.operators.counting import count_unique
from cellmill.operators.demux import get_valid_sample_sheets, demultiplex, has_sample
from cellmill.operators.genes import records_to_placements, assign_reads, get_gene_spans
from cellmill.operators.genome import Genome
from cellmill.operators.isomirs import build_templates
from cellmill.operators.joins import LookupTable
from cellmill.operators.tagging import ReferenceData
from cellmill.sources.fasta import parse_fasta
from cellmill.sources.features import parse_gtf
from cellmill.sources.genome_index import open_genome_index
from cellmill.sources.ledger import file_fingerprint
from cellmill.sources.paths import list_names
from cellmill.sources.sheets import parse_whitelist
from cellmill.sources.tables import SCHEMAS, empty_table, read_table
from cellmill.workspace import checkpoint

# The general catalogue is GTF; all others are GFF3.
GTF_CATALOGUE = "gencode"

# Deeply sequenced libraries are aligned to a different assembly, so they have separate alignment and annotation tables.
DEEP_TABLES = {
    "sam_alignments": "deep_alignments",
    "gene_annotation": "deep_annotation",
}


class CalledCounts(NamedTuple):
    """A checkpointed matrix of unique counts and the cell calls for its barcodes."""

    counts: DataFrame
    barcodes: DataFrame


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables under ``data_dir``.

    Reads and alignment records may contain exact duplicates, which are not removed here. Each job
    deduplicates where its rows are narrowest, or skips that step if duplicates do not affect the result.
    Missing ``optional`` tables are treated as empty, and ``stored_as`` maps table names to their names in storage.
    If a ``genome_index`` directory is given, the FASTA is never read and need not exist.
    """

    spark: SparkSession
    data_dir: str
    optional: Sequence[str] = ()
    stored_as: Mapping[str, str] = field(default_factory=dict)
    genome_index: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        if self._is_absent(name):
            return empty_table(self.spark, SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name, self.stored_as.get(name))

    def files(self, name: str) -> DataFrame:
        """Return one row per Parquet file of a table. Selecting ``_metadata`` does not open the files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{self.data_dir}/{self.stored_as.get(name, name)}.parquet")

    def fingerprint(self, *names: str) -> tuple[int, int | None]:
        """Return the ``file_fingerprint`` of the named tables, skipping missing optional tables."""
        return file_fingerprint(
            {name: self.table(name) for name in names if not self._is_absent(name)}
        )

    def describe_targets(
        self, describe: Callable[[Mapping[str, DataFrame]], object]
    ) -> object:
        """Apply ``describe`` to the source tables of ``targets``. With a genome index, its digest replaces the FASTA."""
        tables = {
            name: self.table(name) for name in ("barcode_whitelist", "gene_annotation")
        }
        if self.genome_index:
            return describe(tables), self.genome().digest
        return describe(tables | {"genome_fasta": self.table("genome_fasta")})

    def whitelist(self) -> DataFrame:
        """Return the allowed cell barcodes."""
        return parse_whitelist(self.table("barcode_whitelist"))

    def genome(self) -> Genome:
        """Return the genome index if configured, otherwise checkpointed FASTA chunks with their positions."""
        if self.genome_index:
            return open_genome_index(self.spark, self.genome_index)
        return checkpoint(parse_fasta(self.table("genome_fasta")))

    def targets(self) -> ReferenceData:
        """Return the reference data: barcode whitelist, genome and gene annotation."""
        return ReferenceData(
            self.whitelist(), self.genome(), self.table("gene_annotation")
        )

    def isomir_templates(self) -> LookupTable:
        """Build a lookup table of the annotated mature miRNA sequences with shifted ends."""
        return build_templates(self.table("gene_annotation"), self.genome())

    def catalogue(self, *names: str) -> DataFrame:
        """Return the lines of the named gene catalogues."""
        return self.table("catalogue_lines").filter(F.col("catalogue").isin(*names))

    def general_features(self) -> DataFrame:
        """Parse the features of the general (GTF) catalogue.

        The text is highly compressible and expensive to parse, so a few file splits can take minutes to
        process. The lines are repartitioned first unless there are already more splits than cores.
        """
        lines = self.catalogue(GTF_CATALOGUE)
        n_cores = self.spark.sparkContext.defaultParallelism
        return parse_gtf(
            lines.repartition(n_cores, "line_no")
            if lines.rdd.getNumPartitions() <= n_cores
            else lines
        )

    def sheets(self) -> DataFrame:
        """Return the sample sheets that pass validation."""
        return get_valid_sample_sheets(
            self.table("sample_manifest"), self.table("sequencing_runs")
        )

    def raw_reads(self) -> DataFrame:
        """Return the multiplexed reads with the concatenated barcode read columns added."""
        return self.table("cluster_reads").withColumns(barcode_read_columns())

    def demultiplexed_reads(self) -> DataFrame:
        """Return the raw reads of runs with a valid sample sheet, assigned to a sample or marked undetermined."""
        return demultiplex(self.raw_reads(), self.sheets())

    def library_reads(self) -> DataFrame:
        """Return the raw reads assigned to a sample."""
        return self.demultiplexed_reads().filter(has_sample())

    def assigned_reads(self) -> DataFrame:
        """Return the externally aligned reads, each with the genes overlapped by any of its hits."""
        return assign_reads(
            records_to_placements(self.table("sam_alignments")),
            get_gene_spans(self.table("gene_annotation")),
        )

    def usable_reads(self) -> DataFrame:
        """Return the assigned reads whose barcode and UMI are valid for counting."""
        return self.assigned_reads().filter(has_usable_tags())

    def unique_counts(self) -> DataFrame:
        """Count molecules per barcode and gene from the usable reads assigned to exactly one gene."""
        return count_unique(self.usable_reads(), CELL_KEY)

    def called_counts(self) -> CalledCounts:
        """Return the unique counts and the cell calls for their barcodes."""
        counts = checkpoint(self.unique_counts())
        return CalledCounts(
            counts, call_cells_by_threshold(compute_barcode_totals(counts))
        )

    def _is_absent(self, name: str) -> bool:
        return name in self.optional and f"{name}.parquet" not in list_names(
            self.spark, self.data_dir
        )
