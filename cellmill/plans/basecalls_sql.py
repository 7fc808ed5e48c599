"""DuckDB SQL reference queries for the ``basecalls`` jobs."""

from cellmill.plans.demux_sql import demultiplexed

_CALLS_SQL = """
SELECT run_id, lane, tile, cycle_no, generate_subscripts(bytes, 1) AS cluster_no, ('0x' || unnest(bytes))::INT AS byte
FROM (
    SELECT DISTINCT run_id, lane, tile, cycle_no,
           regexp_extract_all(hex(file_bytes), '..')[CASE WHEN cycle_no = 0 THEN 13 ELSE 5 END:] AS bytes
    FROM basecall_files
)
"""

VALID_TILES_SQL = """
SELECT run_id, lane, tile, r1_cycles + i1_cycles + r2_cycles + r3_cycles AS n_cycles
FROM basecall_files filter_file
JOIN basecall_files cycle_file USING (run_id, lane, tile) JOIN sequencing_runs USING (run_id)
WHERE filter_file.cycle_no = 0 AND cycle_file.cycle_no BETWEEN 1 AND n_cycles
  AND octet_length(cycle_file.file_bytes) = octet_length(filter_file.file_bytes) - 8
GROUP BY ALL HAVING count(DISTINCT cycle_file.cycle_no) = n_cycles
"""

DECODE_BASECALLS_SQL = f"""
WITH clusters AS (
    SELECT run_id, lane, tile, cluster_no, list(byte ORDER BY cycle_no) AS bytes
    FROM ({_CALLS_SQL}) JOIN ({VALID_TILES_SQL}) USING (run_id, lane, tile)
    WHERE cycle_no BETWEEN 0 AND n_cycles GROUP BY ALL
), called AS (
    SELECT *, array_to_string([CASE WHEN b = 0 THEN 'N' ELSE 'ACGT'[b % 4 + 1] END FOR b IN bytes[2:]], '') AS seq,
           array_to_string([chr(b // 4 + 33) FOR b IN bytes[2:]], '') AS qual,
           r1_cycles AS r1_end, r1_end + i1_cycles AS i1_end, i1_end + r2_cycles AS r2_end
    FROM clusters JOIN sequencing_runs USING (run_id) WHERE bytes[1] % 2 = 1
)
SELECT run_id, lane, tile, cluster_no, seq[:r1_end] AS r1, qual[:r1_end] AS r1_qual,
       seq[r1_end + 1:i1_end] AS i1, qual[r1_end + 1:i1_end] AS i1_qual,
       seq[i1_end + 1:r2_end] AS r2, qual[i1_end + 1:r2_end] AS r2_qual,
       seq[r2_end + 1:] AS r3, qual[r2_end + 1:] AS r3_qual
FROM called
"""

CYCLE_QUALITY_PROFILE_SQL = f"""
SELECT run_id, lane, cycle_no, count(*) AS n_calls,
       count(*) FILTER (byte > 0 AND byte % 4 = 0) AS n_a, count(*) FILTER (byte % 4 = 1) AS n_c,
       count(*) FILTER (byte % 4 = 2) AS n_g, count(*) FILTER (byte % 4 = 3) AS n_t, count(*) FILTER (byte = 0) AS n_n,
       count(*) FILTER (byte // 4 >= 30) AS n_q30, avg(byte // 4) AS mean_quality
FROM ({_CALLS_SQL}) WHERE cycle_no >= 1 GROUP BY ALL
"""

DEMUX_RUN_SQL = f"""
SELECT run_id, lane, tile, cluster_no, project_id, sample_id, index_mismatches,
       r1, r1_qual, i1, i1_qual, r2, r2_qual, r3, r3_qual
FROM ({demultiplexed(DECODE_BASECALLS_SQL)}) JOIN sequencing_runs USING (run_id)
WHERE coalesce(sequencer, 'miseq') IN ('nextseq', 'miseq') AND coalesce(run_module, 'demux') IN ('complete', 'demux')
"""
