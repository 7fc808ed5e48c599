"""DuckDB SQL reference queries for the ``annotation`` jobs."""

from cellmill.plans.catalogues_sql import (
    BUILD_GENCODE_GTF_SQL,
    BUILD_MIRBASE_GTF_SQL,
    BUILD_REFSEQ_RRNA_GTF_SQL,
    PIRNA_GENES_SQL,
    TRNA_FRAGMENT_GENES_SQL,
    gff3_catalogue_sql,
)
from cellmill.plans.features_sql import IS_SMALL_RNA

_A_OVERLAPS_B = """
    a.seqname = b.seqname AND a.start_pos <= b.end_pos AND b.start_pos <= a.end_pos
    AND coalesce(a.strand = b.strand, true)"""
_OVERLAP_LENGTH = "least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) + 1"
_ROW_COLUMNS = "line_no, seqname, feature_type, start_pos, end_pos, strand, gene_id"

_MASKED_SQL = f"""
WITH general AS MATERIALIZED ({BUILD_GENCODE_GTF_SQL}),
direct AS MATERIALIZED (FROM general a SEMI JOIN ({BUILD_REFSEQ_RRNA_GTF_SQL}) b ON {_A_OVERLAPS_B}),
indirect AS (FROM general a SEMI JOIN direct b ON {_A_OVERLAPS_B})
SELECT *, CASE WHEN line_no IN (SELECT line_no FROM direct) THEN 'direct'
               WHEN line_no IN (SELECT line_no FROM indirect) THEN 'indirect' ELSE 'kept' END AS verdict
FROM general
"""

MASK_RRNA_OVERLAPS_SQL = f"SELECT {_ROW_COLUMNS}, verdict FROM ({_MASKED_SQL})"

RRNA_WITHOUT_OVERLAP_SQL = f"""
SELECT {_ROW_COLUMNS}, gene_name FROM ({BUILD_REFSEQ_RRNA_GTF_SQL}) a ANTI JOIN ({BUILD_GENCODE_GTF_SQL}) b ON {_A_OVERLAPS_B}
"""

BUILD_COMBINED_ANNOTATION_SQL = f"""
SELECT row_number() OVER (ORDER BY
           try_cast(regexp_extract(seqname, '^chr([0-9]+)$', 1) AS HUGEINT) NULLS LAST,
           list_position(['chrX', 'chrY', 'chrM'], seqname) NULLS LAST, seqname, strand NULLS LAST, start_pos, end_pos,
           list_position(['mirna', 'pirna', 'trna', 'general', 'rrna'], origin), line_no,
           list_position(['gene', 'transcript', 'exon'], feature_type)) AS sort_no, *
FROM (
    SELECT 'mirna' AS origin, * FROM ({BUILD_MIRBASE_GTF_SQL})
    UNION ALL SELECT 'pirna', * FROM ({PIRNA_GENES_SQL})
    UNION ALL SELECT 'trna', * FROM ({TRNA_FRAGMENT_GENES_SQL})
    UNION ALL SELECT 'general', * EXCLUDE (verdict) FROM ({_MASKED_SQL}) WHERE verdict = 'kept'
    UNION ALL SELECT 'rrna', * FROM ({BUILD_REFSEQ_RRNA_GTF_SQL})
)
"""

BUILD_BIOTYPE_ROUNDS_SQL = f"""
SELECT gene_biotype AS biotype, CASE WHEN {IS_SMALL_RNA} THEN 'small' ELSE 'long' END AS assignation_round,
       count(*) AS n_rows
FROM ({BUILD_COMBINED_ANNOTATION_SQL}) GROUP BY ALL
"""

SMALL_RNA_HOST_GENES_SQL = f"""
WITH combined AS MATERIALIZED (SELECT *, {IS_SMALL_RNA} AS is_small FROM ({BUILD_COMBINED_ANNOTATION_SQL})),
touching AS MATERIALIZED (
    SELECT a.sort_no AS small_no, b.sort_no AS host_no, a.gene_id AS small_gene_id, a.gene_biotype AS small_biotype,
           b.gene_id AS host_gene_id, {_OVERLAP_LENGTH} AS n_shared_bases, b.feature_type, b.is_small
    FROM combined a JOIN combined b ON {_A_OVERLAPS_B} WHERE a.feature_type = 'gene' AND a.is_small
)
SELECT * EXCLUDE (feature_type, is_small),
       EXISTS (FROM touching exon WHERE exon.feature_type = 'exon' AND exon.small_no = pair.small_no
               AND exon.host_gene_id = pair.host_gene_id) AS in_exon
FROM touching pair WHERE feature_type = 'gene' AND NOT is_small
"""

AUDIT_GENE_IDS_SQL = f"""
WITH combined AS MATERIALIZED ({BUILD_COMBINED_ANNOTATION_SQL}),
marked AS (
    SELECT *, NOT EXISTS (
        FROM combined gene WHERE gene.feature_type = 'gene' AND gene.gene_id IS NOT DISTINCT FROM child.gene_id
         AND gene.seqname = child.seqname AND gene.strand IS NOT DISTINCT FROM child.strand
         AND gene.start_pos <= child.start_pos AND child.end_pos <= gene.end_pos
    ) AS is_stray
    FROM combined child
)
SELECT gene_id, count(*) FILTER (feature_type = 'gene') AS n_gene_rows,
       count(*) FILTER (feature_type <> 'gene') AS n_child_rows, count(DISTINCT seqname) AS n_contigs,
       count(*) FILTER (is_stray) AS n_stray_rows
FROM marked GROUP BY gene_id HAVING gene_id IS NULL OR n_gene_rows <> 1 OR n_stray_rows > 0
"""

COMPARE_MIRNA_CATALOGUES_SQL = f"""
SELECT a.line_no, a.id AS mirna_id, b.line_no AS partner_line_no, b.id AS partner_id,
       b.start_pos - a.start_pos AS start_shift, b.end_pos - a.end_pos AS end_shift,
       CASE WHEN b.line_no IS NULL THEN 'absent' WHEN start_shift = 0 AND end_shift = 0 THEN 'same'
            ELSE 'shifted' END AS agreement
FROM (FROM ({gff3_catalogue_sql("mirbase", id="ID")}) WHERE feature_type = 'miRNA') a
LEFT JOIN (FROM ({gff3_catalogue_sql("mirgenedb", id="ID")}) WHERE feature_type = 'miRNA') b ON {_A_OVERLAPS_B}
QUALIFY 1 = row_number() OVER (PARTITION BY a.line_no ORDER BY {_OVERLAP_LENGTH} DESC, b.line_no)
"""

EXPORT_TRANSCRIPT_MODELS_SQL = f"""
WITH parts AS MATERIALIZED (
    SELECT *, min(sort_no) FILTER (feature_type = 'exon') OVER transcript AS model,
           min(start_pos - 1) FILTER (feature_type = 'CDS') OVER transcript AS coding_start,
           max(end_pos) FILTER (feature_type = 'CDS') OVER transcript AS coding_end
    FROM ({BUILD_COMBINED_ANNOTATION_SQL}) WHERE transcript_id IS NOT NULL
    WINDOW transcript AS (PARTITION BY gene_id, transcript_id, seqname, strand)
), exons AS (
    SELECT *, coalesce(start_pos - 1 > max(end_pos) OVER (PARTITION BY model ORDER BY start_pos
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens_block
    FROM parts WHERE feature_type = 'exon'
), blocks AS (
    SELECT model, min(start_pos) - 1 AS low, max(end_pos) AS high
    FROM (SELECT *, sum(opens_block::INT) OVER (PARTITION BY model ORDER BY start_pos) AS block FROM exons)
    GROUP BY model, block
)
SELECT sort_no, gene_id, gene_name, transcript_id, seqname, strand, lows[1] AS tx_start, highs[-1] AS tx_end,
       coalesce(coding_start, tx_end) AS cds_start, coalesce(coding_end, tx_end) AS cds_end,
       len(lows)::INT AS n_blocks, lows AS exon_starts, highs AS exon_ends
FROM parts JOIN (
    SELECT model AS sort_no, list(low ORDER BY low) AS lows, list(high ORDER BY low) AS highs FROM blocks GROUP BY ALL
) USING (sort_no)
"""
