"""Column expressions for parsing the names and identifiers used in gene catalogues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmill.functions.text import matches, substring_from

# Biotypes included in the small-RNA counting round.
SMALL_RNA_BIOTYPES = (
    "miRNA",
    "misc_RNA",
    "Mt_rRNA",
    "Mt_tRNA",
    "piRNA",
    "pre_miRNA",
    "ribozyme",
    "rRNA",
    "rRNA_pseudogene",
    "scaRNA",
    "scRNA",
    "siRNA",
    "snoRNA",
    "snRNA",
    "sRNA",
    "tRF",
    "tRF3",
    "tRF5",
    "tRNA",
    "vault_RNA",
    "Y_RNA",
)

# Chromosomes that follow the numbered ones in natural sort order.
NAMED_CHROMOSOMES = ("chrX", "chrY", "chrM")


def is_small_biotype(
    biotype: Column, small_biotypes: Sequence[str] = SMALL_RNA_BIOTYPES
) -> Column:
    """Check whether a biotype is a class of small RNA. Return false for null."""
    return F.coalesce(biotype.isin(*small_biotypes), F.lit(False))


def is_mature_accession(accession: Column) -> Column:
    """Check whether a miRNA accession identifies a mature form rather than a precursor."""
    return accession.contains("MIM")


def is_mature_name(name: Column) -> Column:
    """Check whether a miRNA name denotes a mature form: ``-miR-``, or ``-let-`` with an arm suffix."""
    return name.rlike("(?s)-miR-|-let-.*[0-9]p")


def is_precursor_name(name: Column) -> Column:
    """Check whether a name from the curated miRNA catalogue denotes a precursor."""
    return name.contains("_pre")


def parent_trna_id(fragment_id: Column) -> Column:
    """Return the id of the parent tRNA of a 5' or 3' fragment."""
    return F.regexp_replace(fragment_id, "-tRF5|-tRF3", "")


def pirna_gene_name(pirna_id: Column) -> Column:
    """Return the gene name for a piRNA id. Genes are spelled ``pir`` and their products ``piR``."""
    return F.replace(pirna_id, F.lit("piR"), F.lit("pir"))


def xref_id(xref: Column, database: str = "GeneID") -> Column:
    """Strip the database prefix from a cross-reference."""
    return F.replace(xref, F.lit(f"{database}:"), F.lit(""))


def rank_in_list(value: Column, ordered_values: Sequence[str]) -> Column:
    """Return the 1-based position of a value in ``ordered_values``. Unlisted values and nulls rank last."""
    position = F.array_position(F.lit(list(ordered_values)), value)
    return F.when(position > 0, position).otherwise(len(ordered_values) + 1)


def contig_sort_key(seqname: Column) -> Column:
    """Build a natural sort key: chr1, chr2, ... chr10, then X, Y and M, then all other contigs by name.

    Numbers are prefixed with their digit count so that they compare correctly at any length.
    """
    number = F.ltrim(substring_from(seqname, 4), F.lit("0"))
    numeric_key = F.concat(F.lit("0"), F.lpad(F.length(number), 9, "0"), number)
    sort_prefix = F.when(matches(seqname, "chr[0-9]+"), numeric_key).otherwise(
        rank_in_list(seqname, NAMED_CHROMOSOMES).cast("string")
    )
    return F.concat(sort_prefix, seqname)
