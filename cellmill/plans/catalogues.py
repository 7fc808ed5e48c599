"""Jobs that parse the raw gene catalogues and convert each to the common annotation schema.

Jobs that write a catalogue save it to ``gtf`` and quarantine unparseable lines in ``broken_lines``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.attributes import gff3_attribute, gff3_pairs, gtf_pairs
from cellmill.functions.genes import rank_in_list
from cellmill.operators import catalogues
from cellmill.operators.annotation import union_annotations
from cellmill.operators.hierarchy import resolve_parents
from cellmill.operators.naming import make_unique
from cellmill.operators.ordering import with_row_numbers
from cellmill.plans.inputs import GTF_CATALOGUE, Inputs
from cellmill.sources.features import (
    broken_lines,
    format_gtf_line,
    parse_gff3,
    write_gtf,
)
from cellmill.sources.folders import write_delimited, write_parquet
from cellmill.sources.ledger import KeyedTable, Ledger
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

_FEATURE_TABLE_SCHEMA = """
    line_no bigint, seqname string, feature_type string, start_pos bigint, end_pos bigint,
    feature_id string, feature_name string, was_changed boolean"""


def read_gff3_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the GFF3 catalogues into typed features with decoded attributes, preserving line numbers."""
    lines = _load_gff3_lines(Inputs(spark, data_dir))
    quarantine_lines(lines, resolve_output_dir(spark, out_dir, "read_gff3_features"))
    return (
        parse_gff3(lines)
        .withColumn("attrs", gff3_pairs(F.col("attributes")))
        .drop("attributes")
    )


def read_gtf_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the GTF catalogue into typed features. Attribute keys may repeat within a feature."""
    inputs = Inputs(spark, data_dir)
    quarantine_lines(
        inputs.catalogue(GTF_CATALOGUE),
        resolve_output_dir(spark, out_dir, "read_gtf_features"),
    )
    return (
        inputs.general_features()
        .withColumn("attrs", gtf_pairs(F.col("attributes")))
        .drop("catalogue", "attributes")
    )


def make_names_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add numeric suffixes to duplicate IDs in each GFF3 catalogue, avoiding collisions with existing IDs."""
    feature_id = gff3_attribute(F.col("attributes"), "ID").alias("feature_id")
    ids = checkpoint(
        parse_gff3(_load_gff3_lines(Inputs(spark, data_dir))).select(
            "catalogue", "line_no", feature_id
        )
    )
    return make_unique(
        ids.withColumn("unique_id", F.col("feature_id")),
        {"unique_id": "_"},
        ["catalogue"],
        ["line_no"],
    )


def resolve_feature_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each GFF3 feature's root ancestor and depth by ID rather than line order.

    Writes orphans and features whose ancestry leads to a cycle to ``unresolved_features``, sorted by line.
    """
    resolved = resolve_parents(parse_gff3(_load_gff3_lines(Inputs(spark, data_dir))))
    unresolved = resolved.filter("depth is null").drop(
        "depth", "root_line_no", "root_id"
    )
    out = resolve_output_dir(spark, out_dir, "resolve_feature_parents")
    write_delimited(
        unresolved, f"{out}/unresolved_features", order=["catalogue", "line_no"]
    )
    return resolved


def build_mirbase_gtf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert miRBase to GTF, mapping precursors to genes and mature miRNAs to transcripts and exons."""
    lines = Inputs(spark, data_dir).catalogue("mirbase")
    out = resolve_output_dir(spark, out_dir, "build_mirbase_gtf")
    return _convert_and_write_gtf(
        lines, lambda: catalogues.build_mirbase_genes(parse_gff3(lines)), out
    )


def build_mirgenedb_gtf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert MirGeneDB to GTF, inferring each mature miRNA's precursor from line order."""
    lines = Inputs(spark, data_dir).catalogue("mirgenedb")
    out = resolve_output_dir(spark, out_dir, "build_mirgenedb_gtf")
    return _convert_and_write_gtf(
        lines, lambda: catalogues.build_mirgenedb_genes(parse_gff3(lines)), out
    )


def build_gencode_gtf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert GENCODE to a gzipped GTF in the common schema, filtering out excluded tags and biotypes."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "build_gencode_gtf")
    lines = inputs.catalogue(GTF_CATALOGUE)
    return _convert_and_write_gtf(
        lines,
        lambda: catalogues.build_gencode_genes(inputs.general_features()),
        out,
        compression="gzip",
    )


def build_refseq_rrna_gtf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract curated RefSeq rRNA genes, map accessions to chromosomes, and add a transcript and exon per gene."""
    lines = Inputs(spark, data_dir).catalogue("refseq")
    out = resolve_output_dir(spark, out_dir, "build_refseq_rrna_gtf")
    return _convert_and_write_gtf(
        lines, lambda: catalogues.build_refseq_rrna_genes(parse_gff3(lines)), out
    )


def refseq_contig_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RefSeq accession-to-chromosome mapping with the feature count of each accession.

    Several accessions can map to one chromosome, which is why an rRNA gene can appear on it twice.
    """
    features = parse_gff3(Inputs(spark, data_dir).catalogue("refseq"))
    feature_counts = features.groupBy("seqname").agg(F.count("*").alias("n_features"))
    return (
        catalogues.build_contig_map(features)
        .join(feature_counts, "seqname")
        .withColumnRenamed("seqname", "accession")
    )


def build_mature_mirna_gtf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each mature miRNA in miRBase and MirGeneDB to a padded gene, writing one GTF per catalogue."""
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "build_mature_mirna_gtf")
    mirbase, mirgenedb = run_concurrently(
        spark,
        lambda: catalogues.build_mirbase_genes(
            parse_gff3(inputs.catalogue("mirbase"))
        ).withColumn("alias_no", F.lit(1)),
        lambda: catalogues.build_mirgenedb_genes(
            parse_gff3(inputs.catalogue("mirgenedb"))
        ),
    )
    mature_genes = checkpoint(
        catalogues.build_mature_mirna_genes(mirgenedb.unionByName(mirbase))
    )
    write_gtf(
        mature_genes,
        f"{out}/gtf",
        catalogues.source_sort_keys(mature_genes),
        folders=["catalogue"],
    )
    return mature_genes


def trna_fragment_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tRNA and its two fragments under one gene that spans all three."""
    return catalogues.build_trna_genes(
        parse_gff3(Inputs(spark, data_dir).catalogue("dashr"))
    ).drop("catalogue")


def pirna_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gene, transcript and exon for each piRNA locus, making IDs unique across loci of the same piRNA."""
    return catalogues.build_pirna_locus_genes(
        parse_gff3(Inputs(spark, data_dir).catalogue("dashr"))
    ).drop("catalogue")


def build_dashr_gtf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the DASHR small non-coding RNA catalogue to one GTF, piRNA genes first, and return its lines."""
    out = resolve_output_dir(spark, out_dir, "build_dashr_gtf")
    pirnas, trnas, _ = run_concurrently(
        spark,
        lambda: checkpoint(pirna_genes(spark, data_dir)),
        lambda: checkpoint(trna_fragment_genes(spark, data_dir)),
        lambda: quarantine_lines(Inputs(spark, data_dir).catalogue("dashr"), out),
    )
    sources = {"pirna": pirnas, "trna": trnas}
    combined = union_annotations(sources)
    numbered = with_row_numbers(
        combined,
        "sort_no",
        [
            rank_in_list(F.col("origin"), list(sources)),
            *catalogues.source_sort_keys(combined),
        ],
    )
    write_gtf(numbered, f"{out}/gtf")
    return numbered.select("sort_no", format_gtf_line().alias("line_text"))


def quarantine_lines(lines: DataFrame, out: str) -> None:
    """Write unparseable catalogue lines with their line numbers and rejection reasons."""
    write_parquet(broken_lines(lines), f"{out}/broken_lines")


def store_named_features(features: DataFrame, store_dir: str) -> KeyedTable:
    """Store one catalogue's features with their IDs and names in a table keyed by ``line_no``."""
    table = KeyedTable(
        Ledger(features.sparkSession, store_dir),
        "features",
        _FEATURE_TABLE_SCHEMA,
        ["line_no"],
    )
    named_features = features.select(
        "line_no",
        "seqname",
        "feature_type",
        "start_pos",
        "end_pos",
        gff3_attribute(F.col("attributes"), "ID").alias("feature_id"),
        gff3_attribute(F.col("attributes"), "Name").alias("feature_name"),
        F.lit(False).alias("was_changed"),
    )
    table.ledger.commit_once(
        "load", lambda commit: table.upsert(commit, named_features)
    )
    return table


def build_precursor_updates(features: DataFrame) -> DataFrame:
    """Return a stored feature table's miRNA precursors with unique IDs and names, flagging changed rows."""
    id_and_name = F.struct("feature_id", "feature_name")
    precursors = features.filter(F.col("feature_type") == catalogues.MIRBASE_PRECURSOR)
    renamed = catalogues.rename_precursors(
        precursors.withColumn("original", id_and_name), within=()
    )
    return renamed.withColumn(
        "was_changed", F.col("was_changed") | (id_and_name != F.col("original"))
    ).drop("original")


def upsert_feature_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert the updated rows by key, leaving other rows unchanged. The operation is idempotent."""
    table.ledger.commit("edits", lambda commit: table.upsert(commit, updates))


def _convert_and_write_gtf(
    lines: DataFrame,
    convert: Callable[[], DataFrame],
    out: str,
    compression: str | None = None,
) -> DataFrame:
    def write_annotation() -> DataFrame:
        annotation = checkpoint(convert().drop("catalogue"))
        write_gtf(
            annotation,
            f"{out}/gtf",
            catalogues.source_sort_keys(annotation),
            compression=compression,
        )
        return annotation

    return run_concurrently(
        lines.sparkSession, write_annotation, lambda: quarantine_lines(lines, out)
    )[0]


def _load_gff3_lines(inputs: Inputs) -> DataFrame:
    return inputs.table("catalogue_lines").filter(F.col("catalogue") != GTF_CATALOGUE)
