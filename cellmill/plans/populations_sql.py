"""DuckDB SQL equivalent of ``populations.find_marker_genes``, which ranks every cell's value, including zeros."""

from cellmill.plans.cells_sql import CELLS_SQL
from cellmill.plans.counts_sql import COUNT_UNIQUE_MATRIX_SQL

FIND_MARKER_GENES_SQL = f"""
WITH typed AS MATERIALIZED (
    SELECT sample_id, cb, n_umis, min(cell_type) AS cell_type FROM ({CELLS_SQL}) JOIN cell_labels USING (sample_id, cb)
    GROUP BY ALL HAVING count(DISTINCT cell_type) = 1
), counted AS MATERIALIZED (FROM ({COUNT_UNIQUE_MATRIX_SQL}) SEMI JOIN typed USING (sample_id, cb)),
shares AS (
    SELECT cell_type, gene_id, coalesce(n_molecules, 0) / n_umis AS share
    FROM (FROM typed, (SELECT DISTINCT gene_id FROM counted)) LEFT JOIN counted USING (sample_id, cb, gene_id)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY gene_id, share) AS t,
           rank() OVER (PARTITION BY gene_id ORDER BY share) + (t - 1) / 2 AS place
    FROM shares
), of_genes AS (
    SELECT gene_id, count(*) AS n, count(*) FILTER (share > 0) AS n_positive, sum(t * t - 1) AS ties, max(t) AS widest
    FROM ranked GROUP BY ALL
), of_types AS (
    SELECT cell_type, gene_id, count(*) AS n1, count(*) FILTER (share > 0) AS n_expressing, avg(share) AS mean_share,
           sum(place) - n1 * (n1 + 1) / 2 AS u
    FROM ranked GROUP BY cell_type, gene_id
)
SELECT cell_type, gene_id, n_expressing, n_positive - n_expressing AS n_expressing_rest, mean_share,
       u / (n1 * (n - n1)) AS auc,
       CASE WHEN widest < n
            THEN (u - n1 * (n - n1) / 2) / sqrt(n1 * (n - n1) / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z_score
FROM of_types JOIN of_genes USING (gene_id) WHERE n1 < n
"""
