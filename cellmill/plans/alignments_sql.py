"""DuckDB SQL reference queries for the ``alignments`` jobs."""

from cellmill.plans.cells_sql import CELLS_SQL
from cellmill.plans.counts_sql import (
    BEST_HITS_SQL,
    GENE_ROWS_SQL,
    HIT_OVERLAPS_GENE,
    HITS_SQL,
    PASSING_HITS_SQL,
    RECORDS_SQL,
    HAS_VALID_TAGS,
    collapse_umis_sql,
)

READ_SAM_ALIGNMENTS_SQL = f"""
SELECT read_id, hit_no, sample_id, is_hit, is_first, sam_flag & 256 > 0 AS is_secondary,
       CASE WHEN is_hit THEN seqname END AS seqname, CASE WHEN is_hit THEN start_pos END AS start_pos,
       CASE WHEN is_hit THEN end_pos END AS end_pos, CASE WHEN is_hit THEN strand END AS strand,
       CASE WHEN is_hit THEN cigar END AS cigar, nm, score, cb, ur
FROM ({RECORDS_SQL})
"""

WRITE_SORTED_ALIGNMENTS_SQL = f"""
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY
           CASE WHEN is_hit THEN (seqname, start_pos) END NULLS LAST, read_id, hit_no) AS sort_no,
       read_id, hit_no, sam_flag, seqname, start_pos, cb, ur
FROM ({RECORDS_SQL})
"""

FILTER_ALIGNMENTS_SQL = f"""
SELECT read_id, hit_no, sample_id, seqname, start_pos, end_pos, strand, nm, match_length FROM ({PASSING_HITS_SQL})
"""

SELECT_BEST_HITS_SQL = BEST_HITS_SQL

STRAND_COVERAGE_SQL = f"""
WITH depths AS (
    SELECT sample_id, seqname, strand, place, count(*) AS depth
    FROM (SELECT *, unnest(range(start_pos, end_pos + 1)) AS place FROM ({BEST_HITS_SQL})) GROUP BY ALL
)
SELECT sample_id, seqname, strand, min(place) AS start_pos, max(place) AS end_pos, depth
FROM (SELECT *, place - row_number() OVER (PARTITION BY sample_id, seqname, strand, depth ORDER BY place) AS stretch
      FROM depths)
GROUP BY sample_id, seqname, strand, depth, stretch
"""

RNA_REGION_METRICS_SQL = f"""
WITH bases AS MATERIALIZED (
    SELECT sample_id, seqname, strand, place, count(*) AS n
    FROM (SELECT *, unnest(range(start_pos, end_pos + 1)) AS place FROM ({BEST_HITS_SQL}) WHERE hi = 1) GROUP BY ALL
), covered AS (
    SELECT base.seqname, base.strand, place,
           CASE WHEN feature_type = 'exon' THEN 2 WHEN gene_biotype IN ('rRNA', 'Mt_rRNA') THEN 1 ELSE 3 END AS kind,
           bool_and(coalesce(gene.strand <> base.strand, false)) AS is_antisense
    FROM (SELECT DISTINCT seqname, strand, place FROM bases) base
    JOIN gene_annotation gene ON base.seqname = gene.seqname AND place BETWEEN start_pos AND end_pos
    WHERE feature_type IN ('gene', 'exon') GROUP BY ALL
), decided AS (FROM covered QUALIFY kind = min(kind) OVER (PARTITION BY seqname, strand, place))
SELECT sample_id, ['ribosomal', 'exonic', 'intronic', 'intergenic'][region_no] AS region,
       sum(n * (coalesce(kind, 4) = region_no)::INT)::BIGINT AS n_bases,
       coalesce(sum(n) FILTER (kind = region_no AND is_antisense), 0)::BIGINT AS n_antisense_bases,
       n_bases / sum(n) AS base_share
FROM (FROM bases LEFT JOIN decided USING (seqname, strand, place)), range(1, 5) regions(region_no)
GROUP BY sample_id, region_no
"""

UNANNOTATED_LOCI_SQL = f"""
WITH outside AS (
    SELECT *, coalesce(start_pos > max(end_pos) OVER (PARTITION BY seqname, strand ORDER BY start_pos
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens_locus
    FROM ({BEST_HITS_SQL}) hit ANTI JOIN ({GENE_ROWS_SQL}) gene ON {HIT_OVERLAPS_GENE}
)
SELECT seqname, strand, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(DISTINCT read_id) AS n_reads,
       count(DISTINCT read_id) FILTER (nh = 1) AS n_unique_reads, count(DISTINCT sample_id) AS n_samples
FROM (SELECT *, sum(opens_locus::INT) OVER (PARTITION BY seqname, strand ORDER BY start_pos) AS locus FROM outside)
GROUP BY seqname, strand, locus
"""

_POSITION_KEY = "sample_id, cb, seqname, strand, five_prime"

DEDUP_ALIGNMENTS_SQL = f"""
WITH placed AS MATERIALIZED (
    SELECT *, CASE strand WHEN '+' THEN start_pos ELSE end_pos END AS five_prime
    FROM ({HITS_SQL}) WHERE is_first AND {HAS_VALID_TAGS}
)
SELECT min(read_id) AS read_id, {_POSITION_KEY}, ub, count(*) AS n_reads
FROM placed JOIN ({collapse_umis_sql("FROM placed", _POSITION_KEY)}) USING ({_POSITION_KEY}, ur) GROUP BY ALL
"""

DEDUPLICATED_HITS_SQL = (
    f"FROM ({HITS_SQL}) WHERE read_id IN (SELECT read_id FROM ({DEDUP_ALIGNMENTS_SQL}))"
)

SPLIT_READS_BY_CELL_SQL = f"""
SELECT sample_id, cb, count(*) AS n_reads, sum(n_hits)::BIGINT AS n_hits,
       count(*) FILTER (length(seq) = length(qual)) AS n_fastq_records,
       coalesce(sum(length(seq)) FILTER (length(seq) = length(qual)), 0)::BIGINT AS n_bases
FROM (SELECT *, count(*) OVER (PARTITION BY read_id) AS n_hits FROM ({DEDUPLICATED_HITS_SQL}))
JOIN ({CELLS_SQL}) USING (sample_id, cb) WHERE is_first GROUP BY ALL
"""

ANNOTATION_COVERAGE_SQL = f"""
WITH sam_alignments AS (FROM deep_alignments),
pairs AS MATERIALIZED (
    SELECT row_no, read_id, sample_id,
           range(greatest(hit.start_pos, gene.start_pos), least(hit.end_pos, gene.end_pos) + 1) AS places
    FROM ({BEST_HITS_SQL}) hit JOIN deep_annotation gene ON {HIT_OVERLAPS_GENE}
), support AS (
    SELECT row_no, count(*) AS hits, count(DISTINCT read_id) AS reads, count(DISTINCT sample_id) AS samples
    FROM pairs GROUP BY row_no
), depths AS (
    SELECT row_no, count(*) AS covered, sum(depth) AS total, max(depth) AS deepest,
           first(place ORDER BY depth DESC, place) AS peak_pos
    FROM (SELECT row_no, place, count(*) AS depth FROM (SELECT row_no, unnest(places) AS place FROM pairs) GROUP BY ALL)
    GROUP BY row_no
)
SELECT row_no, gene_id, feature_type, coalesce(hits, 0) AS n_hits, coalesce(reads, 0) AS n_reads,
       coalesce(samples, 0) AS n_samples, coalesce(covered, 0) AS n_covered_bases,
       coalesce(total, 0) / (end_pos - start_pos + 1) AS mean_depth, coalesce(deepest, 0) AS max_depth, peak_pos
FROM deep_annotation LEFT JOIN support USING (row_no) LEFT JOIN depths USING (row_no)
"""
