"""DuckDB SQL equivalents of the ``mapping`` jobs."""

from cellmill.plans.counts_sql import (
    FIRST_RECORDS_SQL,
    collapse_umis_sql,
    gene_sets,
    single_gene_reads_sql,
)
from cellmill.plans.demux_sql import LIBRARY_READS_SQL
from cellmill.plans.reads_sql import (
    TRIM_CDNA_READS_SQL,
    corrected,
    trim_reads_sql,
    with_inserts_sql,
)

READ_GENOME_FASTA_SQL = r"""
WITH named AS (
    SELECT line_no, bare, last_value(CASE WHEN bare LIKE '>%' THEN regexp_extract(bare, '^>([^ \t]*)', 1) END
                                     IGNORE NULLS) OVER (ORDER BY line_no) AS seqname
    FROM (SELECT line_no, trim(line_text, ' ' || chr(9) || chr(13)) AS bare FROM genome_fasta)
), placed AS (
    SELECT *, (sum(length(bare)) OVER (PARTITION BY seqname ORDER BY line_no))::BIGINT AS end_pos
    FROM named WHERE seqname IS NOT NULL AND bare <> '' AND bare NOT LIKE '>%'
)
SELECT line_no, seqname, end_pos - length(bare) + 1 AS start_pos, end_pos,
       translate(bare, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS seq
FROM placed
"""

_BASES_SQL = f"""
SELECT seqname, unnest(range(start_pos, end_pos + 1)) AS place,
       unnest(split(regexp_replace(seq, '[^ACGT]', '#', 'g'), '')) AS base
FROM ({READ_GENOME_FASTA_SQL})
"""


def _target_windows_sql(width: str) -> str:
    """Build SQL for a sliding window at every genome position. ``width`` is a scalar subquery for the window size."""
    return f"""
WITH chunks AS (
    SELECT seqname, chunk_no, width, concat(bases, lead(bases) OVER (PARTITION BY seqname ORDER BY chunk_no)) AS bases
    FROM (SELECT seqname, (place - 1) // width AS chunk_no, width, string_agg(base, '' ORDER BY place) AS bases
          FROM (SELECT *, ({width}) AS width FROM ({_BASES_SQL})) GROUP BY ALL)
)
SELECT seqname, chunk_no * width + step AS start_pos, substr(bases, step, width) AS target
FROM (SELECT *, unnest(range(1, width + 1)) AS step FROM chunks)
"""


def best_matches(reads: str) -> str:
    """Build SQL for all best ungapped alignments of each insert, with no multi-mapping limit.

    At most one mismatch is allowed, so one of the first two 8-mers must match exactly and can serve as the seed.
    """
    return f"""
WITH queries AS MATERIALIZED (
    SELECT insert_seq, length(insert_seq) AS size, unnest(['+', '-']) AS strand,
           unnest([insert_seq, reverse(translate(insert_seq, 'ACGT', 'TGCA'))]) AS query
    FROM (SELECT DISTINCT insert_seq FROM ({reads}) WHERE length(insert_seq) >= 16)
), targets AS MATERIALIZED ({_target_windows_sql("SELECT max(size) FROM queries")}
), candidates AS (
    FROM queries JOIN targets ON query[1:8] = target[1:8] UNION FROM queries JOIN targets ON query[9:16] = target[9:16]
), passing AS (
    SELECT *, hamming(query, rpad(target, size::INT, '#'))::INT AS nm FROM candidates
    WHERE length(target) >= size AND (nm = 0 OR nm = 1 AND size >= 20)
    QUALIFY nm = min(nm) OVER (PARTITION BY insert_seq)
)
SELECT insert_seq, (row_number() OVER (PARTITION BY insert_seq ORDER BY seqname, start_pos, strand))::INT AS hi,
       (count(*) OVER (PARTITION BY insert_seq))::INT AS nh,
       seqname, start_pos, start_pos + size - 1 AS end_pos, strand, nm, (size - 2 * nm)::INT AS score
FROM passing
"""


def variant_matches_sql(reads: str) -> str:
    """Build SQL for the top-ranked isomiR matches of each insert, joining on keys with one base masked."""
    return f"""
WITH templates AS (
    SELECT row_no AS mature_row, transcript_id AS mirna_id, shift5, shift3,
           CASE strand WHEN '+' THEN bases ELSE reverse(translate(bases, 'ACGT', 'TGCA')) END AS template
    FROM (
        SELECT row_no, transcript_id, strand, shift5, shift3,
               CASE strand WHEN '+' THEN start_pos + shift5 ELSE start_pos - shift3 END AS low,
               CASE strand WHEN '+' THEN end_pos + shift3 ELSE end_pos - shift5 END AS high,
               string_agg(base, '' ORDER BY place) AS bases
        FROM (
            SELECT row_no, transcript_id, strand, start_pos, end_pos, seqname,
                   unnest(range(start_pos - 3, end_pos + 4)) AS place
            FROM gene_annotation WHERE feature_type = 'transcript' AND transcript_biotype = 'miRNA'
              AND strand IS NOT NULL AND transcript_id IS NOT NULL
        ) JOIN ({_BASES_SQL}) USING (seqname, place), range(-3, 4) five(shift5), range(-3, 4) three(shift3)
        WHERE place BETWEEN low AND high GROUP BY ALL HAVING count(*) = high - low + 1
    )
), bodies AS (
    SELECT insert_seq, left(insert_seq, length(insert_seq) - n_added) AS body, right(insert_seq, n_added) AS addition
    FROM (SELECT DISTINCT insert_seq FROM ({reads})), range(4) added(n_added) WHERE length(insert_seq) > n_added
), found AS (
    SELECT DISTINCT insert_seq, mature_row, shift5::INT AS shift5, shift3::INT AS shift3, mirna_id,
           (body <> template)::INT AS n_substitutions, addition
    FROM (SELECT *, unnest([left(body, i) || '_' || body[i + 2:] FOR i IN range(length(body))]) AS blanked
          FROM bodies)
    JOIN (SELECT *, unnest([left(template, i) || '_' || template[i + 2:] FOR i IN range(length(template))]) AS blanked
          FROM templates) USING (blanked)
)
SELECT *, 1 / count(*) OVER (PARTITION BY insert_seq) AS weight
FROM (
    FROM found QUALIFY 1 = rank() OVER (PARTITION BY insert_seq ORDER BY
        abs(shift5) + abs(shift3) + n_substitutions + length(addition), n_substitutions + length(addition))
)
"""


ALIGN_READS_SQL = f"""
SELECT read_id, hit.* EXCLUDE (insert_seq)
FROM ({TRIM_CDNA_READS_SQL}) JOIN ({best_matches(TRIM_CDNA_READS_SQL)}) hit USING (insert_seq) WHERE nh <= 50
"""

_LOCUS_COUNTS_SQL = (
    f"SELECT DISTINCT insert_seq, nh FROM ({best_matches(TRIM_CDNA_READS_SQL)})"
)

UNMAPPED_READS_SQL = f"""
SELECT read_id, run_id, insert_seq, insert_qual,
       CASE WHEN length(insert_seq) = 15 THEN 'too_short' WHEN nh > 50 THEN 'too_many_loci'
            ELSE 'no_match' END AS reason
FROM ({TRIM_CDNA_READS_SQL}) LEFT JOIN ({_LOCUS_COUNTS_SQL}) USING (insert_seq) WHERE nh IS NULL OR nh > 50
"""

ALIGNMENT_STATS_SQL = f"""
SELECT run_id, sample_id, count(*) AS n_raw, count(*) FILTER (length(insert_seq) >= 15) AS n_input,
       count(*) FILTER (nh = 1) AS n_unique, count(*) FILTER (nh BETWEEN 2 AND 50) AS n_multi,
       count(*) FILTER (nh > 50) AS n_too_many, n_input - count(nh) AS n_unmapped,
       avg(length(insert_seq)) FILTER (length(insert_seq) >= 15) AS mean_input_length,
       n_unique / nullif(n_input, 0) AS unique_share
FROM ({with_inserts_sql(LIBRARY_READS_SQL)}) LEFT JOIN ({_LOCUS_COUNTS_SQL}) USING (insert_seq) GROUP BY run_id, sample_id
"""

ANNOTATE_ISOMIRS_SQL = variant_matches_sql(TRIM_CDNA_READS_SQL)

ISOMIR_TYPE_PROFILE_SQL = f"""
SELECT mirna_id, count(DISTINCT insert_seq) AS n_variants, sum(weight) AS n_reads,
       sum(weight * (abs(shift5) + abs(shift3) + n_substitutions + length(addition) = 0)::INT) / n_reads
           AS canonical_share,
       sum(weight * (shift5 <> 0)::INT) / n_reads AS shift5_share,
       sum(weight * (shift3 <> 0)::INT) / n_reads AS shift3_share,
       sum(weight * n_substitutions) / n_reads AS substitution_share,
       sum(weight * (addition <> '')::INT) / n_reads AS addition_share
FROM ({TRIM_CDNA_READS_SQL}) JOIN ({ANNOTATE_ISOMIRS_SQL}) USING (insert_seq) GROUP BY mirna_id
"""

ALIGN_AND_TAG_READS_SQL = f"""
WITH kept AS MATERIALIZED ({corrected(trim_reads_sql(LIBRARY_READS_SQL))}),
hits AS MATERIALIZED (FROM ({best_matches("FROM kept")}) WHERE nh <= 50),
with_genes AS MATERIALIZED (
    SELECT *, CASE WHEN len(gene_ids) = 1 THEN gene_ids[1] END AS gx
    FROM kept LEFT JOIN ({gene_sets("FROM hits", "insert_seq")}) USING (insert_seq)
)
SELECT read_id, coalesce(hi, 0) AS hi, run_id, sample_id, seqname, start_pos, end_pos, strand, coalesce(nh, 0) AS nh,
       nm, score, r1 || r2 AS bc_seq, r1_qual || r2_qual AS bc_qual, cr, ur, cb, cb_status, gx,
       (SELECT min(gene_name) FROM gene_annotation WHERE feature_type = 'gene' AND gene_id = gx) AS gn, ub
FROM with_genes LEFT JOIN hits USING (insert_seq)
LEFT JOIN ({collapse_umis_sql(single_gene_reads_sql("FROM with_genes"), "run_id, sample_id, cb, gx")})
USING (run_id, sample_id, cb, gx, ur)
"""


def best_gapped_matches(reads: str) -> str:
    """Build SQL for all best alignments of each insert with at most one gap.

    Seeds come from the read ends: one side of the gap must have an exact 8-mer or a 10-mer with one mismatch.
    """
    return f"""
WITH queries AS MATERIALIZED (
    SELECT bases, length(bases) AS size, unnest(['+', '-']) AS strand,
           unnest([bases, reverse(translate(bases, 'ACGT', 'TGCA'))]) AS query
    FROM (SELECT DISTINCT insert_seq AS bases FROM ({reads}) WHERE length(insert_seq) >= 16)
), targets AS MATERIALIZED ({_target_windows_sql("SELECT max(size) + 3 FROM queries")}
), anchors AS (
    SELECT DISTINCT query, size, at_end, unnest([if(at_end, right(ten, 8), left(ten, 8))] || flatten(
        [[left(ten, i) || base || ten[i + 2:] FOR base IN ['A', 'C', 'G', 'T']] FOR i IN range(10)])) AS anchor
    FROM (SELECT *, unnest([false, true]) AS at_end, unnest([left(query, 10), right(query, 10)]) AS ten FROM queries)
), starts AS (
    SELECT DISTINCT query, size, shift, seqname, start_pos - if(at_end, size + shift - length(anchor), 0) AS start_pos
    FROM anchors
    JOIN (SELECT seqname, start_pos, unnest([left(target, 8), left(target, 10)]) AS anchor FROM targets) USING (anchor),
    range(-3, 4) shifts(shift)
), splits AS (
    SELECT *, unnest(if(shift = 0, [size], range(4, n_paired - 3))) AS n_left
    FROM (SELECT starts.*, size + least(shift, 0) AS n_paired, rpad(target, (size + shift)::INT, '#') AS stretch
          FROM starts JOIN targets USING (seqname, start_pos) WHERE length(target) >= size + shift)
    WHERE hamming(left(query, 4) || right(query, 4), left(stretch, 4) || right(stretch, 4)) <= 1
), passing AS (
    SELECT *, hamming(left(query, n_left) || right(query, n_paired - n_left),
                      left(stretch, n_left) || right(stretch, n_paired - n_left))::INT AS nm,
           (n_paired - 2 * nm - if(shift = 0, 0, 2 + 2 * abs(shift)))::INT AS score
    FROM splits WHERE nm = 0 AND n_paired >= 16 OR nm = 1 AND n_paired >= 20
    QUALIFY row_number() OVER (PARTITION BY query, seqname, start_pos, shift ORDER BY nm, n_left) = 1
), hits AS (
    SELECT *, (count(*) OVER (PARTITION BY bases))::INT AS nh
    FROM (FROM queries JOIN passing USING (query, size) QUALIFY score = max(score) OVER (PARTITION BY bases))
)
SELECT bases AS insert_seq, seqname, start_pos, start_pos + size + shift - 1 AS end_pos, strand,
       concat(n_left, 'M', if(shift = 0, '', concat(abs(shift), if(shift > 0, 'D', 'I'), n_paired - n_left, 'M')))
           AS cigar,
       nm, score, nh
FROM hits
"""


REALIGN_WITH_INDELS_SQL = f"""
WITH reads AS MATERIALIZED (
    SELECT read_id, sample_id, if(strand = '-', reverse(translate(seq, 'ACGT', 'TGCA')), seq) AS insert_seq
    FROM ({FIRST_RECORDS_SQL})
)
SELECT read_id, seqname, start_pos, end_pos, strand, sample_id, cigar, nm, score, nh
FROM reads JOIN ({best_gapped_matches("FROM reads")}) USING (insert_seq) WHERE nh <= 50
"""
