"""Jobs that merge the normalized catalogues into a combined annotation and analyze it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.attributes import gff3_attribute
from cellmill.functions.text import escape_separators, add_suffix
from cellmill.operators import catalogues
from cellmill.operators.annotation import (
    biotype_rounds,
    find_best_overlaps,
    find_invalid_genes,
    find_host_genes,
    sort_genomic,
    transcript_models,
    union_annotations,
)
from cellmill.operators.intervals import (
    INTERVAL_COLUMNS,
    mask_overlaps,
    overlap_anti_join,
    overlap_join,
)
from cellmill.plans.catalogues import quarantine_lines
from cellmill.plans.inputs import GTF_CATALOGUE, Inputs
from cellmill.sources.features import parse_gff3, write_gtf
from cellmill.sources.folders import write_delimited, write_text
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

# Sources of the combined annotation, in tie-break order for rows with identical coordinates.
ORIGINS = ("mirna", "pirna", "trna", "general", "rrna")

_ROW_COLUMNS = (
    "line_no",
    "seqname",
    "feature_type",
    "start_pos",
    "end_pos",
    "strand",
    "gene_id",
)


def build_combined_annotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the combined annotation: normalize four catalogues, mask general rows with curated rRNA, and sort.

    Writes the sorted annotation as gzipped ``gtf``, along with ``biotype_rounds`` and ``broken_lines``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "build_combined_annotation")
    lines = inputs.catalogue("mirbase", "dashr", GTF_CATALOGUE, "refseq")
    rows, _ = run_concurrently(
        spark,
        lambda: _build_combined_annotation_rows(inputs),
        lambda: quarantine_lines(lines, output_dir),
    )

    def write_sorted_gtf() -> DataFrame:
        annotation = sort_genomic(rows, ORIGINS)
        write_gtf(annotation, f"{output_dir}/gtf", compression="gzip")
        return annotation

    return run_concurrently(
        spark,
        write_sorted_gtf,
        lambda: _write_biotype_rounds(biotype_rounds(rows), output_dir),
    )[0]


def build_biotype_rounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify the combined annotation's biotypes as small or long, and write them as CSV to ``biotype_rounds``."""
    biotypes = checkpoint(
        biotype_rounds(_build_combined_annotation_rows(Inputs(spark, data_dir)))
    )
    _write_biotype_rounds(
        biotypes, resolve_output_dir(spark, out_dir, "build_biotype_rounds")
    )
    return biotypes


def export_transcript_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the combined annotation to one row per transcript with its exon blocks, for genome browsers.

    Writes ``transcript_models`` as tab-separated text in refFlat format, with '.' for missing values.
    """
    models = checkpoint(
        transcript_models(
            sort_genomic(
                _build_combined_annotation_rows(Inputs(spark, data_dir)), ORIGINS
            )
        )
    )
    text_cols = [
        F.coalesce("gene_name", "gene_id"),
        *map(F.col, ("transcript_id", "seqname", "strand")),
    ]
    exon_boundary_cols = [
        F.col(name).cast("array<string>") for name in ("exon_starts", "exon_ends")
    ]
    line = F.concat_ws(
        "\t",
        *(F.coalesce(escape_separators(column), F.lit(".")) for column in text_cols),
        *("tx_start", "tx_end", "cds_start", "cds_end", "n_blocks"),
        *(
            add_suffix(F.array_join(positions, ","), ",")
            for positions in exon_boundary_cols
        ),
    )
    output_dir = resolve_output_dir(spark, out_dir, "export_transcript_models")
    write_text(models, f"{output_dir}/transcript_models", line, order=["sort_no"])
    return models


def mask_rrna_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag general rows for masking if they overlap curated rRNA (direct) or a directly masked row (indirect)."""
    return _mask_general_with_rrna(
        *_build_general_and_rrna_parts(Inputs(spark, data_dir))
    ).select(*_ROW_COLUMNS, "verdict")


def rrna_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated rRNA rows that overlap no row of the general annotation."""
    general, rrna = _build_general_and_rrna_parts(Inputs(spark, data_dir))
    # Index the small rRNA table first, so the anti join only has to index the general intervals that overlap it.
    overlapping_intervals = checkpoint(
        overlap_join(general.select(*INTERVAL_COLUMNS), rrna.select(*INTERVAL_COLUMNS))
        .select(*INTERVAL_COLUMNS)
        .distinct()
    )
    return overlap_anti_join(
        rrna, overlapping_intervals, ["line_no", "seqname"]
    ).select(*_ROW_COLUMNS, "gene_name")


def small_rna_host_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match small-RNA genes to their long host genes, where counting reads by gene span is ambiguous."""
    return find_host_genes(
        sort_genomic(_build_combined_annotation_rows(Inputs(spark, data_dir)), ORIGINS)
    )


def audit_gene_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gene ids in the combined annotation with missing or duplicate gene rows, or rows outside the gene span."""
    return find_invalid_genes(_build_combined_annotation_rows(Inputs(spark, data_dir)))


def compare_mirna_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coordinates of each mature miRNA in the primary catalogue against the curated catalogue."""

    def load_mature_mirnas(catalogue: str) -> DataFrame:
        features = catalogues.filter_feature_types(
            parse_gff3(Inputs(spark, data_dir).catalogue(catalogue)), ["miRNA"]
        )
        return features.select(
            "line_no",
            gff3_attribute(F.col("attributes"), "ID").alias("feature_id"),
            *INTERVAL_COLUMNS,
        )

    best_overlaps = find_best_overlaps(
        checkpoint(load_mature_mirnas("mirbase")), load_mature_mirnas("mirgenedb")
    )
    return best_overlaps.drop(*INTERVAL_COLUMNS).withColumnRenamed(
        "feature_id", "mirna_id"
    )


def _build_combined_annotation_rows(inputs: Inputs) -> DataFrame:
    """Build and checkpoint the five annotation parts concurrently, and return their unsorted union."""
    small_rnas = parse_gff3(inputs.catalogue("dashr"))

    def build_long_rna_parts() -> tuple[DataFrame, DataFrame]:
        general, rrna = _build_general_and_rrna_parts(inputs)
        return (
            _mask_general_with_rrna(general, rrna)
            .filter("verdict = 'kept'")
            .drop("verdict"),
            rrna,
        )

    *small_rna_parts, long_rna_parts = run_concurrently(
        inputs.spark,
        lambda: checkpoint(
            catalogues.build_mirbase_genes(parse_gff3(inputs.catalogue("mirbase")))
        ),
        lambda: checkpoint(catalogues.build_pirna_locus_genes(small_rnas)),
        lambda: checkpoint(catalogues.build_trna_genes(small_rnas)),
        build_long_rna_parts,
    )
    return union_annotations(
        dict(zip(ORIGINS, [*small_rna_parts, *long_rna_parts]))
    ).drop("catalogue")


def _build_general_and_rrna_parts(inputs: Inputs) -> list[DataFrame]:
    return run_concurrently(
        inputs.spark,
        lambda: checkpoint(catalogues.build_gencode_genes(inputs.general_features())),
        lambda: checkpoint(
            catalogues.build_refseq_rrna_genes(parse_gff3(inputs.catalogue("refseq")))
        ),
    )


def _mask_general_with_rrna(general: DataFrame, rrna: DataFrame) -> DataFrame:
    return mask_overlaps(general, rrna, ["line_no"])


def _write_biotype_rounds(biotypes: DataFrame, output_dir: str) -> None:
    sort_cols = [F.lower("biotype").asc_nulls_last(), "biotype"]
    write_delimited(
        biotypes.drop("n_rows"), f"{output_dir}/biotype_rounds", ",", order=sort_cols
    )
