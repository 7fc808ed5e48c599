"""A persistent genome alignment index, built once and used by later jobs instead of the FASTA.

The index is stored in a ledger, so interrupted builds are ignored. It consists of *layers*: the most recently
indexed genome, and each set of contigs added since. Each layer is one commit and contains:

- ``contigs``: each contig's name, length and number of unknown bases;
- ``tiles``: the sequence in overlapping chunks, bucketed by position;
- ``seeds``: the spaced seeds at every position, packed at two bits per base, bucketed and sorted by seed;
- ``layout.json``: the metadata needed to read these tables.

All layers share the same seed patterns and bucketing, so a job shuffles its query seeds only once for all of them.
"""

from __future__ import annotations

import json
import math
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.alignment import seed_gaps
from cellmill.operators.genome import (
    MAX_WINDOW,
    GenomeIndex,
    IndexLayer,
    describe_contigs,
    genome_length,
    build_genome_tiles,
)
from cellmill.operators.joins import compute_table_stats, get_shuffle_partition_count
from cellmill.operators.seeds import build_genome_seeds
from cellmill.protocol import AlignmentLimits
from cellmill.sources.buckets import BucketedTable
from cellmill.sources.folders import write_parquet
from cellmill.sources.ledger import Commit, Ledger, stage_label
from cellmill.sources.paths import create_file, read_file
from cellmill.workspace import checkpoint, run_concurrently

FORMAT_VERSION = 1

_GENOME, _ADDITION = "genome", "contigs"
_LAYOUT_FILE = "layout.json"
_CONTIGS_SCHEMA = "seqname string, contig_length bigint, n_unknown_bases bigint"
_TILES_SCHEMA = "seqname string, tile_no bigint, bases string"
_SEEDS_SCHEMA = "packed_seed bigint, seqname string, start_pos bigint"
_SEEDS_PER_BUCKET = 2**23


class _StagedContigs(NamedTuple):
    """Contigs with their checkpointed tiles and statistics, ready to be written as an index layer."""

    contigs: DataFrame
    tiles: DataFrame
    n_bases: int
    tile_bytes: int
    digest: int | None


def write_genome_index(
    genome_df: DataFrame,
    index_dir: str,
    limits: AlignmentLimits = AlignmentLimits(),
    n_buckets: int | None = None,
) -> GenomeIndex:
    """Index a materialized ``parse_fasta`` genome for inserts of any length, under these ``limits`` or stricter ones.

    Nothing is written if the directory already holds exactly this index, regardless of FASTA case and line width.
    Otherwise the new index supersedes the previous one and its added contigs, whose files are kept for jobs still
    reading them. ``n_buckets`` is the number of seed lookup tasks; by default it scales with the genome size.
    """
    spark = genome_df.sparkSession
    layer = _stage_contigs(genome_df)
    gaps = seed_gaps(layer.n_bases, limits)
    n_buckets = n_buckets or max(
        get_shuffle_partition_count(spark),
        math.ceil(layer.n_bases * len(gaps) / _SEEDS_PER_BUCKET),
    )
    ledger = Ledger(spark, index_dir)
    label = stage_label(_GENOME, FORMAT_VERSION, layer.digest, gaps)
    if not ledger.commits or ledger.commits[-1].label != label:
        ledger.commit(label, partial(_write_index_layer, layer, gaps, n_buckets))
    return open_genome_index(spark, index_dir)


def add_contigs(contigs_df: DataFrame, index_dir: str) -> GenomeIndex:
    """Append materialized ``parse_fasta`` contigs, such as spike-ins or a virus, to an index without rewriting it.

    The cost depends only on the new bases, and hits match those of an index built from all contigs at once. Input
    that was already added or has no bases is a no-op. Otherwise, a duplicate contig name raises ``ValueError``.
    The seed patterns chosen for the original genome are reused, so adding far more bases than that genome has makes
    lookups slower than a rebuild would.
    """
    spark = contigs_df.sparkSession
    index = open_genome_index(spark, index_dir)
    layer = _stage_contigs(contigs_df)
    ledger = Ledger(spark, index_dir)
    label = stage_label(_ADDITION, layer.digest)
    layer_commits = ledger.since(_GENOME)
    if not layer.n_bases or any(commit.label == label for commit in layer_commits):
        return index
    if duplicate := layer.contigs.join(index.contigs, "seqname", "left_semi").first():
        raise ValueError(
            f"The genome index under {index_dir} already has a contig named {duplicate.seqname!r}"
        )
    ledger.commit(
        label,
        partial(
            _write_index_layer,
            layer,
            index.gaps,
            _read_layout(spark, layer_commits[0])["n_buckets"],
        ),
    )
    return open_genome_index(spark, index_dir)


def open_genome_index(spark: SparkSession, index_dir: str) -> GenomeIndex:
    """Open the index in ``index_dir``. Raise an error if it is missing, incomplete or in another format version."""
    ledger = Ledger(spark, index_dir)
    layer_commits = ledger.since(_GENOME)
    if not layer_commits:
        raise FileNotFoundError(f"There is no finished genome index under {index_dir}")
    layouts = [_read_layout(spark, commit) for commit in layer_commits]

    def open_layer(commit: Commit, layout: dict[str, Any]) -> IndexLayer:
        tiles_table, seeds_table = _open_index_tables(
            spark, commit, layout["n_buckets"]
        )
        return IndexLayer(tiles_table.read(), seeds_table.read(), layout["tile_bytes"])

    return GenomeIndex(
        contigs=ledger.read("contigs", _CONTIGS_SCHEMA, layer_commits),
        layers=list(map(open_layer, layer_commits, layouts)),
        gaps=[range(*bounds) for bounds in layouts[0]["gaps"]],
        n_bases=sum(layout["n_bases"] for layout in layouts),
        digest="+".join(commit.label for commit in layer_commits),
    )


def _stage_contigs(fasta_df: DataFrame) -> _StagedContigs:
    tiles_df, n_bases = run_concurrently(
        fasta_df.sparkSession,
        lambda: checkpoint(build_genome_tiles(fasta_df, MAX_WINDOW - 1)),
        lambda: genome_length(fasta_df),
    )
    stats = compute_table_stats(
        tiles_df, digest=F.bit_xor(F.xxhash64(*tiles_df.columns))
    )
    return _StagedContigs(
        describe_contigs(fasta_df), tiles_df, n_bases, stats.n_bytes, stats.digest
    )


def _write_index_layer(
    layer: _StagedContigs, gaps: list[range], n_buckets: int, commit: Commit
) -> None:
    spark = layer.tiles.sparkSession
    tiles_table, seeds_table = _open_index_tables(spark, commit, n_buckets)
    run_concurrently(
        spark,
        lambda: write_parquet(layer.contigs, f"{commit.path}/contigs"),
        lambda: tiles_table.write(layer.tiles),
        lambda: seeds_table.write(build_genome_seeds(layer.tiles, gaps)),
    )
    layout = {
        "version": FORMAT_VERSION,
        "gaps": [[gap.start, gap.stop] for gap in gaps],
        "n_bases": layer.n_bases,
        "n_buckets": n_buckets,
        "tile_bytes": layer.tile_bytes,
    }
    create_file(spark, f"{commit.path}/{_LAYOUT_FILE}", json.dumps(layout).encode())


def _read_layout(spark: SparkSession, commit: Commit) -> dict[str, Any]:
    layout = json.loads(read_file(spark, f"{commit.path}/{_LAYOUT_FILE}"))
    if layout["version"] != FORMAT_VERSION:
        raise ValueError(
            f"The genome index in {commit.path} has format {layout['version']}; build it again."
        )
    return layout


def _open_index_tables(
    spark: SparkSession, commit: Commit, n_buckets: int
) -> tuple[BucketedTable, BucketedTable]:
    return (
        BucketedTable(
            spark,
            f"{commit.path}/tiles",
            _TILES_SCHEMA,
            ["seqname", "tile_no"],
            n_buckets,
        ),
        BucketedTable(
            spark, f"{commit.path}/seeds", _SEEDS_SCHEMA, ["packed_seed"], n_buckets
        ),
    )
