"""DuckDB SQL equivalents of the jobs in ``reports``."""

from cellmill.plans.cells_sql import BARCODE_RANK_SQL
from cellmill.plans.counts_sql import (
    ASSIGN_GENES_SQL,
    COLLAPSE_UMIS_SQL,
    COUNT_UNIQUE_MATRIX_SQL,
    HAS_VALID_TAGS,
    call_cells_sql,
)

FEATURE_STATS_SQL = f"""
SELECT sample_id, outcome, count(*) FILTER (actual = outcome) AS n_reads,
       count(*) FILTER (actual = outcome AND {HAS_VALID_TAGS}) AS n_usable_reads, n_reads / count(*) AS sample_share
FROM (
    SELECT *, unnest(['unmapped', 'no_gene', 'one_gene', 'several_genes']) AS outcome,
           CASE WHEN n_hits = 0 THEN 'unmapped' WHEN len(gene_ids) = 0 THEN 'no_gene'
                WHEN len(gene_ids) = 1 THEN 'one_gene' ELSE 'several_genes' END AS actual
    FROM ({ASSIGN_GENES_SQL})
) GROUP BY sample_id, outcome
"""

LIBRARY_SUMMARY_SQL = f"""
WITH barcodes AS MATERIALIZED ({call_cells_sql(BARCODE_RANK_SQL)}),
of_reads AS (
    SELECT sample_id, count(*) AS n_reads, avg({HAS_VALID_TAGS}::INT) AS valid_share FROM ({ASSIGN_GENES_SQL}) GROUP BY ALL
), of_counts AS (
    SELECT sample_id, sum(gene.n_reads)::BIGINT AS gene_reads, sum(n_molecules)::BIGINT AS molecules,
           count(DISTINCT gene_id) FILTER (is_cell) AS genes
    FROM ({COUNT_UNIQUE_MATRIX_SQL}) gene JOIN barcodes USING (sample_id, cb) GROUP BY ALL
), of_cells AS (
    SELECT sample_id, count(*) AS cells, median(n_umis) AS median_umis, median(n_genes) AS median_genes,
           sum(n_reads) AS cell_reads
    FROM barcodes WHERE is_cell GROUP BY ALL
)
SELECT sample_id, n_reads, valid_share, coalesce(gene_reads, 0) AS n_gene_reads, coalesce(molecules, 0) AS n_molecules,
       1 - molecules / gene_reads AS saturation, coalesce(cells, 0) AS n_cells, coalesce(genes, 0) AS n_genes_detected,
       median_umis, median_genes, cell_reads / gene_reads AS reads_in_cells_share
FROM of_reads LEFT JOIN of_counts USING (sample_id) LEFT JOIN of_cells USING (sample_id)
"""

SATURATION_CURVE_SQL = f"""
SELECT sample_id, depth_percent::INT AS depth_percent, sum(k * depth_percent / 100) AS expected_reads,
       sum(1 - pow(1 - depth_percent / 100, k)) AS expected_molecules
FROM (SELECT sample_id, sum(n_reads) AS k, unnest(range(10, 101, 10)) AS depth_percent
      FROM ({COLLAPSE_UMIS_SQL}) GROUP BY sample_id, cb, gene_id, ub)
GROUP BY ALL
"""

COLLECT_QC_REPORTS_SQL = r"""
WITH named AS (
    SELECT *, regexp_extract(file_path,
        '([^/]*)_(Summary\.csv|UMIperCellSorted\.txt|Barcodes\.stats|Features\.stats)$', ['stem', 'ending']) AS name
    FROM qc_report_lines
), chosen AS (
    SELECT *, name.stem AS sample_id,
           CASE name.ending[1] WHEN 'S' THEN 'summary' WHEN 'U' THEN 'umi' WHEN 'B' THEN 'barcode'
                ELSE 'feature' END AS section,
           CASE section WHEN 'summary' THEN ',' ELSE chr(9) END AS separator, split(line_text, separator) AS cells
    FROM named WHERE name.ending <> '' QUALIFY file_path = max(file_path) OVER (PARTITION BY name)
)
SELECT sample_id, section, trim(line_text[:-length(cells[-1]) - 2], ' ') AS metric,
       CASE WHEN regexp_full_match(cells[-1], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN cells[-1]::DOUBLE END AS metric_value, file_path
FROM chosen WHERE len(cells) > 1 AND metric <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, metric)
"""
