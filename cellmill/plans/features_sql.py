"""DuckDB SQL equivalents of the ``features`` jobs."""

from cellmill.functions.genes import SMALL_RNA_BIOTYPES
from cellmill.plans.alignments_sql import DEDUPLICATED_HITS_SQL
from cellmill.plans.counts_sql import FIRST_RECORDS_SQL, HIT_OVERLAPS_GENE, HITS_SQL
from cellmill.plans.mapping_sql import variant_matches_sql

IS_SMALL_RNA = f"coalesce(gene_biotype IN {SMALL_RNA_BIOTYPES}, false)"


def _assign_by_rounds_sql(hits_sql: str) -> str:
    return f"""
WITH reached AS (
    SELECT DISTINCT read_id, gene_id, priority
    FROM ({hits_sql}) hit JOIN (
        SELECT *, CASE WHEN {IS_SMALL_RNA} AND feature_type = 'gene' THEN 1 WHEN {IS_SMALL_RNA} THEN NULL
                       WHEN feature_type = 'exon' THEN 2 WHEN feature_type = 'gene' THEN 3 END AS priority
        FROM gene_annotation
    ) gene ON {HIT_OVERLAPS_GENE}
    QUALIFY priority = min(priority) OVER (PARTITION BY read_id)
)
SELECT read_id, gene_id, sample_id, cb, ['small', 'long_exon', 'long_intron'][priority] AS round_name,
       1 / count(*) OVER (PARTITION BY read_id) AS weight
FROM reached JOIN ({FIRST_RECORDS_SQL}) USING (read_id)
"""


def _group_features_sql(assignments_sql: str) -> str:
    return f"""
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT read_id, round_name, gene_id, count(*) OVER (PARTITION BY round_name, gene_id) AS n_reads
    FROM ({assignments_sql})
), links AS MATERIALIZED (
    SELECT round_name, a.gene_id, b.gene_id AS next_id FROM sized a JOIN sized b USING (read_id, round_name)
    GROUP BY ALL HAVING 2 * count(*) >= min(least(a.n_reads, b.n_reads))
), connected AS (
    SELECT round_name, gene_id, gene_id AS origin FROM sized
    UNION SELECT round_name, next_id, origin FROM connected JOIN links USING (round_name, gene_id)
)
SELECT round_name, gene_id, n_reads, min(origin) AS group_id, count(*) AS n_genes
FROM (SELECT DISTINCT round_name, gene_id, n_reads FROM sized) JOIN connected USING (round_name, gene_id) GROUP BY ALL
"""


ASSIGN_BY_ROUNDS_SQL = _assign_by_rounds_sql(HITS_SQL)
GROUP_FEATURES_SQL = _group_features_sql(ASSIGN_BY_ROUNDS_SQL)

COUNT_FEATURE_MATRIX_SQL = f"""
WITH assignments AS MATERIALIZED ({_assign_by_rounds_sql(DEDUPLICATED_HITS_SQL)})
SELECT sample_id, cb, round_name, group_id, n_genes, sum(weight) AS n_molecules
FROM assignments JOIN ({_group_features_sql("FROM assignments")}) USING (round_name, gene_id) GROUP BY ALL
"""

COUNT_ISOMIR_MATRIX_SQL = f"""
WITH molecules AS MATERIALIZED (
    SELECT sample_id, cb, CASE strand WHEN '+' THEN seq ELSE reverse(translate(seq, 'ACGT', 'TGCA')) END AS insert_seq
    FROM ({DEDUPLICATED_HITS_SQL}) WHERE is_first
)
SELECT sample_id, cb, mirna_id, insert_seq, sum(weight) AS n_isomir,
       sum(sum(weight)) OVER (PARTITION BY sample_id, cb, mirna_id) AS n_mirna
FROM molecules JOIN ({variant_matches_sql("FROM molecules")}) USING (insert_seq)
GROUP BY sample_id, cb, mirna_id, insert_seq
"""
