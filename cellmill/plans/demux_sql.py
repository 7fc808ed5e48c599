"""DuckDB SQL equivalents of the ``demux`` jobs."""

from cellmill.plans.runs_sql import VALIDATE_MANIFEST_SQL


def demultiplexed(reads_sql: str) -> str:
    """Build a query that demultiplexes runs with a valid sample sheet by comparing each index with every sheet row."""
    return f"""
WITH raw_reads AS MATERIALIZED (
    FROM ({reads_sql}) WHERE run_id IN (SELECT run_id FROM ({VALIDATE_MANIFEST_SQL}) WHERE status = 'ok')
), matched_indexes AS (
    SELECT run_id, i1, project_id, sample_id,
           len([i FOR i IN range(1, length(i1) + 1) IF i1[i] <> index_seq[i]])::INT AS index_mismatches
    FROM (SELECT DISTINCT run_id, i1 FROM raw_reads)
    JOIN sample_manifest USING (run_id) LEFT JOIN sequencing_runs USING (run_id)
    WHERE length(i1) = length(index_seq) AND index_mismatches <= coalesce(barcode_mismatches, 1)
)
SELECT raw_reads.*, coalesce(project_id, 'Undetermined') AS project_id,
       coalesce(sample_id, 'Undetermined') AS sample_id, index_mismatches
FROM raw_reads LEFT JOIN matched_indexes USING (run_id, i1)
"""


DISTINCT_READS_SQL = "SELECT DISTINCT * FROM cluster_reads"
DEMULTIPLEXED_SQL = demultiplexed(DISTINCT_READS_SQL)
LIBRARY_READS_SQL = f"FROM ({DEMULTIPLEXED_SQL}) WHERE index_mismatches IS NOT NULL"

DEMULTIPLEX_READS_SQL = f"""
SELECT read_id, run_id, lane, project_id, sample_id, index_mismatches FROM ({DEMULTIPLEXED_SQL})
"""

DEMUX_STATS_SQL = f"""
SELECT run_id, lane, project_id, sample_id, count(*) AS n_reads,
       count(*) FILTER (index_mismatches = 0) AS n_perfect, count(*) FILTER (index_mismatches > 0) AS n_mismatched,
       sum(length(concat(r1, r2, r3)))::BIGINT AS yield_bases,
       sum(len([q FOR q IN split(concat(r1_qual, r2_qual, r3_qual), '') IF ascii(q) >= 63]))::BIGINT AS q30_bases,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, lane) AS lane_share
FROM ({DEMULTIPLEXED_SQL}) GROUP BY run_id, lane, project_id, sample_id
"""

TOP_UNKNOWN_INDEXES_SQL = f"""
SELECT run_id, lane, (row_number() OVER (PARTITION BY run_id, lane ORDER BY count(*) DESC, i1))::INT AS index_rank,
       i1, count(*) AS n_reads, count(*) / sum(count(*)) OVER (PARTITION BY run_id, lane) AS unknown_share
FROM ({DEMULTIPLEXED_SQL}) WHERE index_mismatches IS NULL AND i1 IS NOT NULL
GROUP BY run_id, lane, i1 QUALIFY index_rank <= 10
"""

INDEX_HOPPING_REPORT_SQL = f"""
WITH molecules AS MATERIALIZED (
    SELECT run_id, sample_id, (r1 || r2)[:24] AS tags, regexp_replace(r3[5:], 'A{{8}}.*$|A{{3,7}}$', '') AS insert_seq,
           count(*) AS n
    FROM ({LIBRARY_READS_SQL})
    WHERE length(insert_seq) >= 15 AND regexp_full_match(tags[17:], '[ACGT]{{8}}') AND tags[17:] <> repeat(tags[17], 8)
    GROUP BY ALL
), compared AS (
    SELECT run_id, own.sample_id, own.n, count(*) > 1 AS is_shared,
           max(other.n) > own.n AND 5 * max(other.n) >= 4 * sum(other.n) AS is_foreign
    FROM molecules own JOIN molecules other USING (run_id, tags, insert_seq)
    GROUP BY run_id, own.sample_id, tags, insert_seq, own.n
)
SELECT run_id, sample_id, count(*) AS n_molecules, count(*) FILTER (is_shared) AS n_shared,
       count(*) FILTER (is_foreign) AS n_foreign, coalesce(sum(n) FILTER (is_foreign), 0) / sum(n) AS foreign_read_share
FROM compared GROUP BY ALL
"""

WRITE_SAMPLE_FASTQ_SQL = f"""
SELECT run_id, project_id, sample_id, segment, count(*) AS n_records, coalesce(sum(n_bases), 0)::BIGINT AS n_bases
FROM (
    SELECT run_id, project_id, sample_id, unnest(['R1', 'R2', 'R3']) AS segment,
           length(unnest([r1 || r1_qual, r2 || r2_qual, r3 || r3_qual])) // 2 AS n_bases
    FROM ({DEMULTIPLEXED_SQL}) JOIN sequencing_runs USING (run_id) WHERE write_fastq
) GROUP BY ALL
"""
