"""DuckDB SQL equivalents of the ``reads`` jobs."""

from cellmill.plans.demux_sql import DISTINCT_READS_SQL, LIBRARY_READS_SQL


def with_inserts_sql(reads: str) -> str:
    """Build SQL that trims ``r3`` and adds ``insert_seq``, ``insert_qual`` and ``tail_found``."""
    return f"""
SELECT *, regexp_replace(r3[5:], 'A{{8}}.*$|A{{3,7}}$', '') AS insert_seq,
       substr(r3_qual, 5, length(insert_seq)) AS insert_qual, insert_seq <> r3[5:] AS tail_found
FROM ({reads})
"""


def trim_reads_sql(reads: str) -> str:
    """Build SQL that trims reads and keeps those that meet the minimum insert length."""
    return f"FROM ({with_inserts_sql(reads)}) WHERE length(insert_seq) >= 15"


def with_tags_sql(reads: str) -> str:
    """Build SQL that extracts the raw barcode and UMI from ``r1`` and ``r2`` and adds ``umi_status``."""
    return f"""
SELECT *, CASE WHEN length(r1 || r2) >= 24 THEN (r1 || r2)[1:16] END AS cr,
       CASE WHEN length(r1 || r2) >= 24 THEN (r1 || r2)[17:24] END AS ur,
       CASE WHEN ur IS NULL THEN 'too_short' WHEN ur LIKE '%N%' THEN 'has_n'
            WHEN ur = repeat(ur[1], 8) THEN 'homopolymer' ELSE 'ok' END AS umi_status
FROM ({reads})
"""


def corrected(reads: str) -> str:
    """Build SQL that corrects each raw barcode by comparing it with every whitelisted barcode seen in its library."""
    return f"""
WITH tagged AS MATERIALIZED ({with_tags_sql(reads)}),
seen AS (SELECT DISTINCT run_id, sample_id, cr FROM tagged WHERE cr IS NOT NULL),
listed AS (
    SELECT run_id, sample_id, cr AS entry FROM seen
    WHERE cr IN (SELECT trim(line_text, ' ' || chr(9) || chr(13)) FROM barcode_whitelist)
), near AS (
    SELECT run_id, sample_id, cr, list(entry) AS entries
    FROM seen JOIN listed USING (run_id, sample_id) WHERE hamming(cr, entry) <= 1 GROUP BY ALL
)
SELECT tagged.*,
       CASE WHEN cr IS NULL THEN 'too_short' WHEN list_contains(entries, cr) THEN 'exact'
            WHEN len(entries) = 1 THEN 'corrected' WHEN len(entries) > 1 THEN 'ambiguous'
            ELSE 'no_match' END AS cb_status,
       CASE cb_status WHEN 'exact' THEN cr WHEN 'corrected' THEN entries[1] END AS cb
FROM tagged LEFT JOIN near USING (run_id, sample_id, cr)
"""


EXTRACT_BARCODES_SQL = (
    f"SELECT read_id, cr, ur, umi_status FROM ({with_tags_sql(DISTINCT_READS_SQL)})"
)

CORRECT_BARCODES_SQL = f"SELECT read_id, run_id, sample_id, cr, cb, cb_status FROM ({corrected(LIBRARY_READS_SQL)})"

BARCODE_STATS_SQL = f"""
SELECT run_id, sample_id, cb_status, umi_status, count(*) AS n_reads,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, sample_id) AS library_share
FROM ({corrected(LIBRARY_READS_SQL)}) GROUP BY run_id, sample_id, cb_status, umi_status
"""

TRIM_CDNA_READS_SQL = f"""
SELECT read_id, run_id, insert_seq, insert_qual, tail_found FROM ({trim_reads_sql(DISTINCT_READS_SQL)})
"""

INSERT_LENGTH_PROFILE_SQL = f"""
SELECT run_id, length(insert_seq)::INT AS insert_length, count(*) AS n_reads,
       count(*) FILTER (tail_found) AS n_with_tail, insert_length >= 15 AS is_kept,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS run_share
FROM ({with_inserts_sql(DISTINCT_READS_SQL)}) WHERE r3 IS NOT NULL GROUP BY run_id, insert_length
"""

COLLAPSE_INSERTS_SQL = f"""
SELECT insert_seq, count(*) AS n_reads, count(DISTINCT run_id) AS n_runs,
       row_number() OVER (ORDER BY count(*) DESC, insert_seq) AS abundance_rank
FROM ({TRIM_CDNA_READS_SQL}) GROUP BY insert_seq
"""

TRIM_ADAPTERS_WITH_ERRORS_SQL = f"""
WITH stretches AS (
    SELECT rest, first, unnest(range(3, least(length(rest) - first + 1, 13) + 1)) AS size
    FROM (SELECT rest, unnest(range(1, length(rest) + 1)) AS first
          FROM (SELECT DISTINCT r3[5:] AS rest FROM cluster_reads))
    WHERE contains(substr(rest, first, 2), 'A')
), best AS (
    SELECT rest, first, m::INT AS adapter_bases, levenshtein(substr(rest, first, size), repeat('A', m))::INT AS n_errors
    FROM (SELECT *, unnest(if(first + size > length(rest), range(3, 13), [12])) AS m FROM stretches)
    WHERE abs(size - m) * 10 <= m AND n_errors * 10 <= m
    QUALIFY row_number() OVER (PARTITION BY rest ORDER BY m - 2 * n_errors DESC, first, n_errors) = 1
)
SELECT read_id, run_id, coalesce(left(rest, first - 1), r3[5:]) AS insert_seq,
       substr(r3_qual, 5, length(insert_seq)) AS insert_qual, adapter_bases, n_errors
FROM ({DISTINCT_READS_SQL}) LEFT JOIN best ON rest = r3[5:] WHERE length(insert_seq) >= 15
"""
