"""Normalise five kinds of gene catalogue to a common annotation schema of genes, transcripts and exons.

Each builder takes parsed features and returns annotation rows that retain ``catalogue`` and ``line_no``.
Line order matters: it determines the suffixes of duplicate names and the parent precursor of a mature miRNA.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.functions import genes
from cellmill.functions.attributes import (
    gff3_attribute,
    gff3_values,
    gtf_attribute,
    gtf_has_any,
)
from cellmill.functions.text import add_suffix
from cellmill.operators.genes import MATURE_PADDING, pad_intervals
from cellmill.operators.joins import lookup_join
from cellmill.operators.naming import make_unique
from cellmill.operators.ordering import forward_fill
from cellmill.sources.features import FIXED_FIELDS
from cellmill.workspace import checkpoint

LEVELS = ("gene", "transcript", "exon")
ID_COLUMNS = (
    "gene_id",
    "gene_name",
    "gene_biotype",
    "transcript_id",
    "transcript_name",
    "transcript_biotype",
    "exon_id",
)

# The ``source_name`` values of the normalised catalogues.
MIRBASE_SOURCE = "mirbase_v22.1"
MIRGENEDB_SOURCE = "mirgenedb_v2.1"
DASHR_SOURCE = "dashr_v2"

# Excluded from GENCODE: duplicated (PAR) or readthrough genes, miRNAs (sourced elsewhere) and low-confidence genes.
EXCLUDED_TAGS = ("readthrough_transcript", "PAR")
EXCLUDED_BIOTYPES = ("miRNA", "artifact", "TEC")

MIRBASE_PRECURSOR = "miRNA_primary_transcript"

_FILE_KEY = ("catalogue",)
_SOURCE_POSITION_COLUMNS = ("catalogue", "line_no", "alias_no")


def build_mirbase_genes(features: DataFrame) -> DataFrame:
    """Convert precursors to genes and mature miRNAs to their transcripts and exons, linked by ``Derives_from``."""
    entries = _with_attributes(
        features, feature_id="ID", feature_name="Name", parent_id="Derives_from"
    )
    renamed = checkpoint(rename_precursors(checkpoint(entries)))
    unique_entries = checkpoint(
        make_unique(renamed, {"feature_name": "_"}, _FILE_KEY, ["line_no"])
    )

    accession = F.col("feature_id")
    name = F.col("feature_name")
    is_mature = genes.is_mature_accession(accession)
    return expand_levels(
        forward_fill(
            unique_entries,
            _FILE_KEY,
            ["line_no"],
            {"gene_name": F.when(~genes.is_mature_name(name), name)},
        ),
        levels=_mirna_levels(MIRBASE_PRECURSOR),
        everywhere={
            "source_name": F.lit(MIRBASE_SOURCE),
            "gene_id": F.when(is_mature, F.col("parent_id")).otherwise(accession),
            "gene_biotype": F.lit("pre_miRNA"),
            "transcript_id": F.when(is_mature, accession),
            "transcript_name": F.when(genes.is_mature_name(name), name),
        },
        below_gene={"transcript_biotype": F.lit("miRNA")},
        exon_id=F.when(is_mature, add_suffix(accession, ".e")),
    )


def rename_precursors(
    features: DataFrame, within: Sequence[str] = _FILE_KEY
) -> DataFrame:
    """Make ``feature_id`` and ``feature_name`` unique among precursors. ``features`` should be materialised."""
    is_precursor = F.col("feature_type") == MIRBASE_PRECURSOR
    return make_unique(
        features,
        {"feature_id": "_", "feature_name": "-"},
        within,
        ["line_no"],
        among=is_precursor,
    )


def build_mirgenedb_genes(features: DataFrame) -> DataFrame:
    """Build genes like ``build_mirbase_genes``, with one entry per alias and the preceding precursor as the parent.

    The aliases are accessions in the primary catalogue; features without an alias are dropped.
    """
    order_cols = ["line_no", "alias_no"]
    aliases = features.select(
        "*",
        F.posexplode(gff3_values(F.col("attributes"), "Alias")).alias(
            "alias_no", "alias"
        ),
    )
    entries = _with_attributes(
        aliases.withColumn("alias_no", F.col("alias_no") + 1), feature_id="ID"
    )
    unique_entries = checkpoint(
        make_unique(checkpoint(entries), {"alias": "."}, _FILE_KEY, order_cols)
    )

    accession = F.col("alias")
    name = F.col("feature_id")
    is_mature = genes.is_mature_accession(accession)
    is_precursor = genes.is_precursor_name(name)
    parent_columns = {
        "gene_id": F.when(~is_mature, accession),
        "gene_name": F.when(is_precursor, name),
    }
    return expand_levels(
        forward_fill(unique_entries, _FILE_KEY, order_cols, parent_columns),
        levels=_mirna_levels("pre_miRNA"),
        everywhere={
            "source_name": F.lit(MIRGENEDB_SOURCE),
            "gene_biotype": F.lit("pre_miRNA"),
            "transcript_id": F.when(is_mature, accession),
            "transcript_name": F.when(~is_precursor, name),
            "transcript_biotype": F.lit("miRNA"),
        },
        exon_id=F.when(is_mature, add_suffix(accession, ".e")),
    )


def build_mature_mirna_genes(
    mirna_genes: DataFrame, padding: int = MATURE_PADDING
) -> DataFrame:
    """Build a separate padded gene for each mature miRNA in a miRBase or MirGeneDB annotation."""
    accession = F.col("transcript_id")
    name = F.col("transcript_name")
    mature_mirnas = mirna_genes.filter(
        (F.col("feature_type") == "transcript") & accession.isNotNull()
    )
    return expand_levels(
        pad_intervals(mature_mirnas, padding),
        everywhere={
            "gene_id": accession,
            "gene_name": name,
            "gene_biotype": F.lit("mature_miRNA"),
            "transcript_biotype": F.lit("miRNA"),
        },
        below_gene={
            "transcript_id": add_suffix(accession, ".t"),
            "transcript_name": add_suffix(name, "t"),
        },
        exon_id=add_suffix(accession, ".e"),
    )


def build_trna_genes(features: DataFrame) -> DataFrame:
    """Convert each tRNA and its 5' and 3' fragments to three transcripts of one gene that spans them all."""
    feature_id = F.col("feature_id")
    gene_id = genes.parent_trna_id(feature_id)
    trna_features = _with_attributes(
        filter_feature_types(drop_alt_contigs(features), ["tRF5", "tRNA", "tRF3"]),
        feature_id="ID",
    )

    # Wrap the join key in a struct to make the join null-safe.
    trna_features = checkpoint(
        trna_features.withColumn("gene", F.struct(gene_id.alias("id")))
    )
    gene_spans = trna_features.groupBy("gene").agg(
        F.min("start_pos").alias("gene_start"), F.max("end_pos").alias("gene_end")
    )
    return expand_levels(
        lookup_join(trna_features, gene_spans, ["gene"], "inner"),
        levels=F.when(F.col("feature_type") == "tRF5", _levels(*LEVELS)).otherwise(
            _levels("transcript", "exon")
        ),
        everywhere={
            **_default_source_columns(DASHR_SOURCE),
            "gene_id": gene_id,
            "gene_name": gene_id,
            "gene_biotype": F.lit("tRNA"),
        },
        on_gene={"start_pos": F.col("gene_start"), "end_pos": F.col("gene_end")},
        below_gene={
            "transcript_id": feature_id,
            "transcript_name": feature_id,
            "transcript_biotype": F.lit("tRNA"),
        },
        exon_id=add_suffix(feature_id, ".e"),
    )


def build_pirna_locus_genes(
    features: DataFrame, transcript_biotype: str = "tRNA"
) -> DataFrame:
    """Build one gene per piRNA locus, each with a unique id and name.

    The default ``transcript_biotype`` matches the value that existing annotations use for these transcripts.
    """
    loci = filter_feature_types(drop_alt_contigs(features), ["piRNA"])
    entries = checkpoint(
        _with_attributes(loci, feature_id="ID", accession="ncbiAccession")
    )
    name = F.col("feature_id")
    accession = F.col("accession")
    return expand_levels(
        make_unique(
            entries, {"feature_id": "_", "accession": "_"}, _FILE_KEY, ["line_no"]
        ),
        everywhere={
            **_default_source_columns(DASHR_SOURCE),
            "gene_id": accession,
            "gene_name": genes.pirna_gene_name(name),
            "gene_biotype": F.lit("piRNA"),
        },
        below_gene={
            "transcript_id": add_suffix(accession, ".t"),
            "transcript_name": name,
            "transcript_biotype": F.lit(transcript_biotype),
        },
        exon_id=add_suffix(accession, ".e"),
    )


def build_gencode_genes(
    features: DataFrame,
    excluded_tags: Sequence[str] = EXCLUDED_TAGS,
    excluded_biotypes: Sequence[str] = EXCLUDED_BIOTYPES,
) -> DataFrame:
    """Convert GENCODE to the common schema. Each line is filtered independently, on its biotype and all its tags."""
    attributes = F.col("attributes")
    parsed = features.withColumns(
        {
            name: gtf_attribute(attributes, name.replace("_biotype", "_type"))
            for name in ID_COLUMNS
        }
    )
    is_allowed_biotype = F.col("gene_biotype").isNull() | ~F.col("gene_biotype").isin(
        *excluded_biotypes
    )
    return _select_annotation_columns(
        parsed.filter(
            is_allowed_biotype & ~gtf_has_any(attributes, "tag", excluded_tags)
        )
    )


def build_refseq_rrna_genes(
    features: DataFrame, accession_pattern: str | None = None
) -> DataFrame:
    """Build the curated rRNA genes, each with a transcript and an exon, mapping accessions to chromosome names.

    Patches and alternative scaffolds also map to a chromosome but keep their own coordinates, so a gene
    can appear twice. To avoid that, pass an ``accession_pattern`` that matches only primary contigs.
    """
    curated = features.filter(F.col("source_name") == "BestRefSeq")
    if accession_pattern:
        curated = curated.filter(F.col("seqname").rlike(accession_pattern))
    parsed = _with_attributes(
        curated, gene_biotype="gene_biotype", xref="Dbxref", gene_name="gene"
    )
    gene_id = genes.xref_id(F.col("xref"))
    return expand_levels(
        map_contigs(
            parsed.filter(F.col("gene_biotype") == "rRNA"), build_contig_map(features)
        ),
        everywhere={**_default_source_columns("BestRefSeq"), "gene_id": gene_id},
        below_gene={
            "transcript_id": add_suffix(gene_id, ".t"),
            "transcript_name": F.col("gene_name"),
            "transcript_biotype": F.lit("rRNA"),
        },
        exon_id=add_suffix(gene_id, ".t.e"),
    )


def build_contig_map(features: DataFrame) -> DataFrame:
    """Return the distinct pairs of accession (``seqname``) and known ``chromosome``."""
    with_chromosome = _with_attributes(
        features.filter(F.col("attributes").contains("chromosome=")),
        chromosome="chromosome",
    )
    return (
        with_chromosome.filter(F.col("chromosome") != "Unknown")
        .select("seqname", "chromosome")
        .distinct()
    )


def map_contigs(features: DataFrame, contig_map: DataFrame) -> DataFrame:
    """Replace accessions with ``chr`` names, emitting one row per matching chromosome and dropping unmatched rows."""
    mapped = lookup_join(features, contig_map, ["seqname"], "inner")
    return mapped.withColumn("seqname", F.concat(F.lit("chr"), "chromosome")).select(
        *features.columns
    )


def filter_feature_types(
    features: DataFrame, feature_types: Sequence[str]
) -> DataFrame:
    """Keep only features of the given types."""
    return features.filter(F.col("feature_type").isin(*feature_types))


def drop_alt_contigs(features: DataFrame) -> DataFrame:
    """Keep only features on primary chromosomes, whose names have no underscore."""
    return features.filter(~F.col("seqname").contains("_"))


def expand_levels(
    entries: DataFrame,
    *,
    everywhere: Mapping[str, Column],
    exon_id: Column,
    levels: Column | None = None,
    on_gene: Mapping[str, Column] | None = None,
    below_gene: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode each entry into one row per level (by default gene, transcript and exon) and set each level's columns."""
    level = F.col("_level")
    columns = {
        **everywhere,
        **{
            name: F.when(level == "gene", value).otherwise(F.col(name))
            for name, value in (on_gene or {}).items()
        },
        **{
            name: F.when(level != "gene", value)
            for name, value in (below_gene or {}).items()
        },
        "exon_id": F.when(level == "exon", exon_id),
        "feature_type": level,
    }
    exploded = entries.withColumn(
        "_level", F.explode(_levels(*LEVELS) if levels is None else levels)
    )
    return _select_annotation_columns(exploded.withColumns(columns))


def source_sort_keys(annotation: DataFrame) -> list[Column]:
    """Return sort keys that restore source line order, with genes before their transcripts and exons."""
    position_keys = [
        F.col(column)
        for column in _SOURCE_POSITION_COLUMNS
        if column in annotation.columns
    ]
    return [
        *position_keys,
        F.col("seqname"),
        genes.rank_in_list(F.col("feature_type"), LEVELS),
    ]


def _with_attributes(features: DataFrame, **attribute_keys: str) -> DataFrame:
    columns = {
        column: gff3_attribute(F.col("attributes"), key)
        for column, key in attribute_keys.items()
    }
    return features.withColumns(columns).drop("attributes")


def _levels(*names: str) -> Column:
    return F.lit(list(names))


def _mirna_levels(precursor_type: str) -> Column:
    feature_type = F.col("feature_type")
    levels_by_type = F.when(feature_type == precursor_type, _levels("gene")).when(
        feature_type == "miRNA", _levels("transcript", "exon")
    )
    return levels_by_type.otherwise(_levels("transcript"))


def _default_source_columns(source_name: str) -> dict[str, Column]:
    return {
        "source_name": F.lit(source_name),
        "score": F.lit(None).cast("double"),
        "phase": F.lit(None).cast("int"),
    }


def _select_annotation_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(column for column in _SOURCE_POSITION_COLUMNS if column in df.columns),
        *FIXED_FIELDS,
        *ID_COLUMNS,
    )
