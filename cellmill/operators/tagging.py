"""Tag trimmed reads with their cell barcode, genomic alignments and genes.

Barcode correction needs only the distinct barcodes and alignment only the distinct inserts, so the
two run concurrently and their results are joined back to the reads as lookup tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.alignment import filter_accepted_hits, align_inserts
from cellmill.operators.barcodes import (
    apply_corrections,
    find_corrections,
    has_usable_tags,
)
from cellmill.operators.counting import count_reads_per_umi
from cellmill.operators.gapped import align_with_gaps
from cellmill.operators.genes import (
    get_gene_attribute,
    collect_gene_ids,
    get_gene_spans,
)
from cellmill.operators.genome import Genome
from cellmill.operators.intervals import overlap_join
from cellmill.operators.joins import LookupTable, lookup_join
from cellmill.operators.umis import collapse
from cellmill.protocol import Protocol
from cellmill.workspace import checkpoint, run_concurrently


class ReferenceData(NamedTuple):
    """Reference data for tagging: the barcode whitelist, a persisted genome or its index, and the gene annotation."""

    whitelist: DataFrame
    genome: Genome
    annotation: DataFrame


def find_accepted_hits(
    reads: DataFrame, genome: Genome, protocol: Protocol
) -> DataFrame:
    """Return the best hits of each distinct insert, excluding inserts that exceed the multi-mapping limit.

    If the protocol allows gaps, each hit includes a CIGAR string.
    """
    limits, gaps = protocol.alignment, protocol.gaps
    hits = (
        align_with_gaps(reads, genome, limits, gaps)
        if gaps
        else align_inserts(reads, genome, limits)
    )
    return filter_accepted_hits(hits, limits)


def tag_reads(
    reads: DataFrame,
    library_key: Sequence[str],
    reference: ReferenceData,
    protocol: Protocol = Protocol(),
    keep_hits: bool = False,
    align_only: Column | None = None,
) -> DataFrame:
    """Add ``cb``, ``cb_status`` and ``gene_ids`` to persisted reads that have ``cr`` and ``insert_seq``.

    ``keep_hits`` also adds a ``hits`` array. Both ``gene_ids`` and ``hits`` are null for reads without an accepted
    alignment. If ``align_only`` is given, they may also be null for reads that do not satisfy that predicate.
    """

    def build_alignment_lookup() -> LookupTable:
        reads_to_align = reads if align_only is None else reads.filter(align_only)
        hits = find_accepted_hits(reads_to_align, reference.genome, protocol)
        hits_by_insert = overlap_join(
            hits, get_gene_spans(reference.annotation), keep_unmatched=True
        ).groupBy("insert_seq")
        aligned_inserts = hits_by_insert.agg(
            collect_gene_ids(),
            F.collect_set(F.struct(*hits.drop("insert_seq").columns)).alias("hits"),
        )
        return LookupTable(
            aligned_inserts if keep_hits else aligned_inserts.drop("hits"),
            ["insert_seq"],
        )

    corrections, alignment_lookup = run_concurrently(
        reads.sparkSession,
        lambda: find_corrections(reads, reference.whitelist, library_key),
        build_alignment_lookup,
    )
    return alignment_lookup.join_to(apply_corrections(reads, corrections))


def tag_alignments(
    reads: DataFrame,
    library_key: Sequence[str],
    reference: ReferenceData,
    protocol: Protocol = Protocol(),
) -> DataFrame:
    """Return one row per hit of each read, with the read's tags. An unmapped read gets one row with ``hi`` and ``nh`` 0.

    A read assigned to exactly one gene gets the gene ID ``gx``, gene name ``gn`` and corrected UMI ``ub``. Collapsing
    leaves most UMIs unchanged, so the lookup table contains only those that change.
    """
    cell_key = [*library_key, "cb"]
    is_usable = has_usable_tags(protocol.barcodes)
    group_key = [*cell_key, "gene_id"]
    tagged_reads = checkpoint(
        tag_reads(reads, library_key, reference, protocol, keep_hits=True)
    )
    umi_corrections = collapse(
        count_reads_per_umi(tagged_reads.filter(is_usable), cell_key), group_key
    ).filter("ub != ur")
    is_in_group = reduce(
        and_, (F.col(column).isNotNull() for column in group_key), is_usable
    )

    with_gene_id = tagged_reads.withColumn(
        "gene_id", F.when(F.size("gene_ids") == 1, F.get("gene_ids", 0))
    )
    with_gene_name = lookup_join(
        with_gene_id, get_gene_attribute(reference.annotation, "gene_name"), ["gene_id"]
    )
    return (
        lookup_join(with_gene_name, umi_corrections.drop("n_reads"), [*group_key, "ur"])
        .withColumn("ub", F.when(is_in_group, F.coalesce("ub", "ur")))
        .select("*", F.inline_outer("hits"))
        .fillna(0, ["hi", "nh"])
        .withColumnsRenamed({"gene_id": "gx", "gene_name": "gn"})
        .drop("hits", "gene_ids")
    )
