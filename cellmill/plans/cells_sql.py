"""DuckDB SQL reference queries for the jobs in ``cells``."""

from cellmill.plans.counts_sql import (
    COUNT_MULTI_UNIFORM_SQL,
    COUNT_UNIQUE_MATRIX_SQL,
    GENE_ROWS_SQL,
    call_cells_sql,
)

BARCODE_RANK_SQL = f"""
SELECT sample_id, cb, sum(n_molecules)::BIGINT AS n_umis, sum(n_reads)::BIGINT AS n_reads, count(*) AS n_genes,
       row_number() OVER (PARTITION BY sample_id ORDER BY sum(n_molecules) DESC, cb) AS cb_rank
FROM ({COUNT_UNIQUE_MATRIX_SQL}) GROUP BY sample_id, cb
"""

CALL_CELLS_SQL = f"SELECT sample_id, cb, n_umis, min_umis, is_cell FROM ({call_cells_sql(BARCODE_RANK_SQL)})"
CELLS_SQL = f"SELECT sample_id, cb, n_umis FROM ({CALL_CELLS_SQL}) WHERE is_cell"

CELL_BIOTYPE_PROFILE_SQL = f"""
SELECT sample_id, cb, coalesce(gene_biotype, 'unknown') AS biotype, sum(n_molecules)::BIGINT AS n_molecules,
       count(*) AS n_genes, sum(n_molecules) / max(n_umis) AS cell_share
FROM ({COUNT_UNIQUE_MATRIX_SQL}) JOIN ({CELLS_SQL}) USING (sample_id, cb)
JOIN (SELECT gene_id, min(gene_biotype) AS gene_biotype FROM ({GENE_ROWS_SQL}) GROUP BY ALL) USING (gene_id)
GROUP BY ALL
"""

PSEUDOBULK_COUNTS_SQL = f"""
SELECT sample_id, gene_id, sum(n_total) AS n_total, count(*) AS n_cells, count(*) / max(all_cells) AS detected_share,
       1e6 * sum(n_total) / sum(sum(n_total)) OVER (PARTITION BY sample_id) AS per_million
FROM ({COUNT_MULTI_UNIFORM_SQL})
JOIN (SELECT *, count(*) OVER (PARTITION BY sample_id) AS all_cells FROM ({CELLS_SQL})) USING (sample_id, cb)
GROUP BY sample_id, gene_id
"""

FIT_DROPLET_MIXTURE_SQL = f"""
WITH RECURSIVE points AS MATERIALIZED (SELECT sample_id, cb, ln(n_umis) AS x FROM ({BARCODE_RANK_SQL})),
fits AS (
    SELECT sample_id, unnest(['empty', 'cell']) AS component, 0.5::DOUBLE AS weight,
           unnest([min(x), max(x)]) AS centre, 1::DOUBLE AS spread, 0 AS step
    FROM points GROUP BY sample_id HAVING min(x) < max(x)
    UNION ALL
    SELECT sample_id, component, avg(p), sum(p * x) / sum(p),
           greatest(sum(p * x * x) / sum(p) - (sum(p * x) / sum(p)) ** 2, 0.05), step + 1
    FROM (
        SELECT *, density / sum(density) OVER (PARTITION BY sample_id, cb) AS p
        FROM (SELECT *, weight / sqrt(spread) * exp(-((x - centre) ** 2) / (2 * spread)) AS density
              FROM fits JOIN points USING (sample_id) WHERE step < 30)
    ) GROUP BY sample_id, component, step
)
SELECT sample_id, component, weight, exp(centre) AS typical_umis, spread AS log_variance FROM fits WHERE step = 30
"""
