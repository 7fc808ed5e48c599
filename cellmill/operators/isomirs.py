"""Annotate sequences as variants (isomiRs) of mature miRNAs.

A template is a mature miRNA with either end shifted by a few bases along the genome. A variant is a
template with at most one substitution, followed by a few bases that were added after transcription.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.dna import mismatches_up_to_one, get_segment, reverse_complement
from cellmill.functions.text import substring_from
from cellmill.operators.cells import CELL_KEY
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.genes import filter_mature_mirnas
from cellmill.operators.genome import Genome, fetch_bases
from cellmill.operators.joins import LookupTable, lookup_join

MAX_SHIFT = 3
MAX_ADDITION = 3

_JOIN_KEY = ("length", "half_no", "half")


def build_templates(annotation: DataFrame, genome: Genome) -> LookupTable:
    """Build a lookup table of all templates within contig bounds, keyed by length and by each sequence half."""
    mature_mirnas = (
        filter_mature_mirnas(annotation)
        .filter(F.col("strand").isNotNull())
        .select(
            F.col("row_no").alias("mature_row"),
            F.col("transcript_id").alias("mirna_id"),
            F.col("start_pos").alias("mature_start"),
            F.col("end_pos").alias("mature_end"),
            "seqname",
            "strand",
            F.greatest(F.col("start_pos") - MAX_SHIFT, F.lit(1)).alias("start_pos"),
            (F.col("end_pos") + MAX_SHIFT).alias("end_pos"),
        )
    )
    shifts = F.lit(list(range(-MAX_SHIFT, MAX_SHIFT + 1)))
    shifted = (
        fetch_bases(mature_mirnas, genome)
        .withColumn("shift5", F.explode(shifts))
        .withColumn("shift3", F.explode(shifts))
    )

    start = F.expr("mature_start + if(strand = '+', shift5, -shift3) - start_pos + 1")
    end = F.expr("mature_end + if(strand = '+', shift3, -shift5) - start_pos + 1")
    genomic_seq = F.substring("bases", start.cast("int"), (end - start + 1).cast("int"))
    template = F.when(F.col("strand") == "+", genomic_seq).otherwise(
        reverse_complement(genomic_seq)
    )
    templates = shifted.filter(
        start.between(1, end) & (end <= F.length("bases"))
    ).select("mature_row", "shift5", "shift3", "mirna_id", template.alias("template"))
    return LookupTable(_with_join_keys(templates, F.col("template")), _JOIN_KEY)


def match_variants(inserts: DataFrame, templates: LookupTable) -> DataFrame:
    """Return the best matches for each distinct ``insert_seq``, splitting ``weight`` equally among ties.

    Matches are ranked by total edits, then by untemplated edits (substitutions and additions). A single
    substitution leaves one half of a template intact, so an equi-join on halves finds every match.
    """
    insert = F.col("insert_seq")
    trimmed_inserts = (
        inserts.select(insert)
        .distinct()
        .withColumn("n_added", F.explode(F.lit(list(range(MAX_ADDITION + 1)))))
        .withColumn("body", F.left(insert, F.length(insert) - F.col("n_added")))
    )
    candidates = templates.join_to(
        _with_join_keys(trimmed_inserts, F.col("body")), "inner"
    )
    matches = with_columns_evaluated_once(
        candidates,
        n_substitutions=mismatches_up_to_one(F.col("body"), F.col("template")),
    )

    insert_window = Window.partitionBy(insert)
    n_untemplated = F.col("n_substitutions") + F.col("n_added")
    rank = F.rank().over(
        insert_window.orderBy(
            F.abs("shift5") + F.abs("shift3") + n_untemplated, n_untemplated
        )
    )
    deduplicated = matches.filter(
        "n_substitutions = 1 or n_substitutions = 0 and half_no = 0"
    )
    best_matches = deduplicated.withColumn("rank", rank).filter(F.col("rank") == 1)
    return best_matches.select(
        "insert_seq",
        "mature_row",
        "shift5",
        "shift3",
        "mirna_id",
        "n_substitutions",
        substring_from(insert, F.col("length") + 1).alias("addition"),
        (1 / F.count("*").over(insert_window)).alias("weight"),
    )


def count_variants(sequences: DataFrame, templates: LookupTable) -> DataFrame:
    """Convert ``n_molecules`` per cell and insert into ``n_isomir`` per variant and ``n_mirna`` per miRNA.

    ``sequences`` should be materialized.
    """
    weights = (
        match_variants(sequences, templates)
        .groupBy("insert_seq", "mirna_id")
        .agg(F.sum("weight").alias("weight"))
    )
    counts = lookup_join(sequences, weights, ["insert_seq"], "inner").select(
        *CELL_KEY,
        "mirna_id",
        "insert_seq",
        (F.col("n_molecules") * F.col("weight")).alias("n_isomir"),
    )
    return counts.withColumn(
        "n_mirna", F.sum("n_isomir").over(Window.partitionBy(*CELL_KEY, "mirna_id"))
    )


def compute_variant_shares(inserts: DataFrame, templates: LookupTable) -> DataFrame:
    """Return each miRNA's read count and fraction of reads per variant type. ``inserts`` must have ``n_reads``."""
    variant_conditions = {
        "canonical": "shift5 = 0 and shift3 = 0 and n_substitutions = 0 and addition = ''",
        "shift5": "shift5 != 0",
        "shift3": "shift3 != 0",
        "substitution": "n_substitutions > 0",
        "addition": "addition != ''",
    }
    weighted_reads = F.col("n_reads") * F.col("weight")
    shares = [
        (
            F.sum(weighted_reads * F.expr(condition).cast("int"))
            / F.sum(weighted_reads)
        ).alias(f"{kind}_share")
        for kind, condition in variant_conditions.items()
    ]
    by_mirna = (
        match_variants(inserts, templates)
        .join(inserts, "insert_seq")
        .groupBy("mirna_id")
    )
    return by_mirna.agg(
        F.count_distinct("insert_seq").alias("n_variants"),
        F.sum(weighted_reads).alias("n_reads"),
        *shares,
    )


def _with_join_keys(df: DataFrame, bases: Column) -> DataFrame:
    halves = df.withColumn("half_no", F.explode(F.lit([0, 1])))
    return halves.withColumns(
        {"length": F.length(bases), "half": get_segment(bases, F.col("half_no"), 2)}
    )
