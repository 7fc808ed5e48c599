"""DuckDB SQL reference queries for the jobs in ``counts``."""

HAS_VALID_TAGS = "coalesce(cb IS NOT NULL AND regexp_full_match(ur, '[ACGT]{8}') AND ur <> repeat(ur[1], 8), false)"
HIT_OVERLAPS_GENE = """
    hit.seqname = gene.seqname AND hit.start_pos <= gene.end_pos AND gene.start_pos <= hit.end_pos
    AND coalesce(hit.strand = gene.strand, true)"""

GENE_ROWS_SQL = "FROM gene_annotation WHERE feature_type = 'gene'"

RECORDS_SQL = """
SELECT *, sam_flag & 4 = 0 AND seqname IS NOT NULL AND start_pos IS NOT NULL AND cigar IS NOT NULL AS is_hit,
       hit_no = min(hit_no) OVER (PARTITION BY read_id) AS is_first,
       CASE WHEN sam_flag & 16 = 0 THEN '+' ELSE '-' END AS strand,
       (start_pos - 1 + list_sum(regexp_extract_all(cigar, '([0-9]+)[MDN]', 1)::BIGINT[]))::BIGINT AS end_pos
FROM (SELECT DISTINCT * FROM sam_alignments)
"""
HITS_SQL = f"FROM ({RECORDS_SQL}) WHERE is_hit"
FIRST_RECORDS_SQL = f"FROM ({RECORDS_SQL}) WHERE is_first"

PASSING_HITS_SQL = f"""
SELECT *, try_cast(cigar[:-2] AS INT) AS match_length FROM ({HITS_SQL})
WHERE regexp_full_match(cigar, '[0-9]+M') AND (nm = 0 AND match_length >= 16 OR nm = 1 AND match_length >= 20)
"""

BEST_HITS_SQL = f"""
SELECT read_id, hit_no, (row_number() OVER (PARTITION BY read_id ORDER BY hit_no))::INT AS hi,
       (count(*) OVER (PARTITION BY read_id))::INT AS nh, sample_id, seqname, start_pos, end_pos, strand, score
FROM (
    FROM (SELECT * REPLACE (coalesce(score, match_length - 2 * nm) AS score) FROM ({PASSING_HITS_SQL}))
    QUALIFY score = max(score) OVER (PARTITION BY read_id)
) QUALIFY nh <= 50
"""


def gene_sets(hits: str, key: str, genes: str = GENE_ROWS_SQL) -> str:
    """Build a query for the sorted IDs of the genes overlapped by each ``key``'s hits, omitting keys with none."""
    return f"""
SELECT {key}, list_sort(list(DISTINCT gene_id)) AS gene_ids
FROM ({hits}) hit JOIN ({genes}) gene ON {HIT_OVERLAPS_GENE} GROUP BY ALL
"""


def assign_genes_sql(hits: str = HITS_SQL, genes: str = GENE_ROWS_SQL) -> str:
    """Build a query that left-joins every read in the alignment records to the genes its ``hits`` overlap."""
    return f"""
SELECT read_id, sample_id, batch_no, cb, ur, coalesce(gene_ids, []) AS gene_ids
FROM ({FIRST_RECORDS_SQL}) LEFT JOIN ({gene_sets(hits, "read_id", genes)}) USING (read_id)
"""


def collapse_umis_sql(reads: str, group_key: str, directional: bool = False) -> str:
    """Build a query that maps each group's distinct UMIs to a corrected UMI, ``ub``, by transitive closure."""
    merge_condition = "a.n_reads >= 2 * b.n_reads - 1" if directional else "true"
    order_by = "n_origin DESC, origin" if directional else "origin"
    return f"""
WITH RECURSIVE umis AS MATERIALIZED (SELECT {group_key}, ur, count(*) AS n_reads FROM ({reads}) GROUP BY ALL),
arrows AS MATERIALIZED (
    SELECT {group_key}, a.ur, b.ur AS next_ur FROM umis a JOIN umis b USING ({group_key})
    WHERE hamming(a.ur, b.ur) = 1 AND {merge_condition}
), reach AS (
    SELECT {group_key}, ur, ur AS origin, n_reads AS n_origin FROM umis
    UNION SELECT {group_key}, next_ur, origin, n_origin FROM reach JOIN arrows USING ({group_key}, ur)
)
SELECT {group_key}, ur, n_reads, first(origin ORDER BY {order_by}) AS ub
FROM umis JOIN reach USING ({group_key}, ur) GROUP BY ALL
"""


def single_gene_reads_sql(reads: str) -> str:
    """Build a query for the reads with valid tags and exactly one assigned gene."""
    return f"SELECT *, gene_ids[1] AS gene_id FROM ({reads}) WHERE len(gene_ids) = 1 AND {HAS_VALID_TAGS}"


def unique_counts(reads: str, cell_key: str = "sample_id, cb") -> str:
    """Build a query that counts single-gene reads, raw UMIs and molecules per cell and gene."""
    return f"""
SELECT {cell_key}, gene_id, sum(n_reads)::BIGINT AS n_reads, count(*) AS n_raw_umis, count(DISTINCT ub) AS n_molecules
FROM ({collapse_umis_sql(single_gene_reads_sql(reads), f"{cell_key}, gene_id")}) GROUP BY ALL
"""


def multi_gene_molecules_sql(reads: str, cell_key: str = "sample_id, cb") -> str:
    """Build a query that groups multi-gene reads into molecules and intersects their gene sets."""
    return f"""
FROM (
    SELECT {cell_key}, ur, list_sort(list_reduce(list(gene_ids), lambda a, b: list_intersect(a, b))) AS gene_ids,
           count(*) AS n_reads
    FROM ({reads}) read WHERE len(read.gene_ids) > 0 AND {HAS_VALID_TAGS}
    GROUP BY ALL HAVING min(len(read.gene_ids)) > 1
) WHERE len(gene_ids) > 0
"""


def multi_gene_counts_sql(reads: str, cell_key: str = "sample_id, cb") -> str:
    """Build a query for unique counts and the totals of all four modes, distributing each molecule individually."""
    gene_window = f"OVER (PARTITION BY {cell_key}, gene_id)"
    molecule_window = f"OVER (PARTITION BY {cell_key}, ur)"
    return f"""
WITH RECURSIVE counted_reads AS MATERIALIZED ({reads}),
singles AS MATERIALIZED (
    SELECT {cell_key}, gene_id, n_molecules AS n_unique FROM ({unique_counts("FROM counted_reads", cell_key)})
), members AS MATERIALIZED (
    SELECT {cell_key}, ur, gene_id, equal_share, coalesce(n_unique, 0) AS own, own + sum(equal_share) {gene_window} AS uniform
    FROM (SELECT *, unnest(gene_ids) AS gene_id, 1 / len(gene_ids) AS equal_share
          FROM ({multi_gene_molecules_sql("FROM counted_reads", cell_key)}))
    LEFT JOIN singles USING ({cell_key}, gene_id)
), steps AS (
    SELECT {cell_key}, ur, gene_id, own, uniform AS n, 0 AS step, false AS is_last FROM members
    UNION ALL
    SELECT {cell_key}, ur, gene_id, own, new_n, step + 1,
           step + 1 = 100 OR max(round(abs(new_n - n), 9)) OVER (PARTITION BY {cell_key}) < 0.01
    FROM (SELECT *, own + sum(share) {gene_window} AS new_n
          FROM (SELECT *, n / sum(n) {molecule_window} AS share FROM steps WHERE NOT is_last))
), totals AS (
    SELECT {cell_key}, gene_id, max(uniform) AS uniform, max(own) + sum(by_unique) AS prop_unique,
           max(own) + sum(by_uniform) AS rescue, max(n) AS em
    FROM (SELECT *, coalesce(own / nullif(sum(own) {molecule_window}, 0), equal_share) AS by_unique,
                 uniform / sum(uniform) {molecule_window} AS by_uniform FROM members)
    JOIN (SELECT {cell_key}, ur, gene_id, n FROM steps WHERE is_last) USING ({cell_key}, ur, gene_id) GROUP BY ALL
)
SELECT {cell_key}, gene_id, coalesce(n_unique, 0) AS n_unique, coalesce(uniform, n_unique) AS n_uniform,
       coalesce(prop_unique, n_unique) AS n_prop_unique, coalesce(rescue, n_unique) AS n_rescue,
       coalesce(em, n_unique) AS n_em
FROM singles FULL JOIN totals USING ({cell_key}, gene_id)
"""


def call_cells_sql(totals: str) -> str:
    """Build a query that adds the per-sample UMI threshold and the ``is_cell`` flag to the barcode totals."""
    return f"""
SELECT * EXCLUDE (ranked), greatest((ranked[least(31, len(ranked))] + 5) // 10, 1)::BIGINT AS min_umis,
       n_umis >= min_umis AS is_cell
FROM (SELECT *, list_reverse_sort(list(n_umis) OVER (PARTITION BY sample_id)) AS ranked FROM ({totals}))
"""


def _count_in_mode_sql(total_column: str, reads: str = assign_genes_sql()) -> str:
    return f"SELECT sample_id, cb, gene_id, n_unique, {total_column} AS n_total FROM ({multi_gene_counts_sql(reads)})"


ASSIGN_GENES_SQL = f"""
SELECT read_id, sample_id, cb, ur, coalesce(n_hits, 0)::INT AS n_hits, gene_ids
FROM ({assign_genes_sql()}) LEFT JOIN (SELECT read_id, count(*) AS n_hits FROM ({HITS_SQL}) GROUP BY ALL) USING (read_id)
"""

COLLAPSE_UMIS_SQL = collapse_umis_sql(
    single_gene_reads_sql(assign_genes_sql()), "sample_id, cb, gene_id"
)
COLLAPSE_UMIS_DIRECTIONAL_SQL = collapse_umis_sql(
    single_gene_reads_sql(assign_genes_sql()),
    "sample_id, cb, gene_id",
    directional=True,
)
COUNT_UNIQUE_MATRIX_SQL = unique_counts(assign_genes_sql())
MULTI_GENE_MOLECULES_SQL = multi_gene_molecules_sql(assign_genes_sql())
COUNT_MULTI_UNIFORM_SQL = _count_in_mode_sql("n_uniform")
COUNT_MULTI_PROP_UNIQUE_SQL = _count_in_mode_sql("n_prop_unique")
COUNT_MULTI_RESCUE_SQL = _count_in_mode_sql("n_rescue")
COUNT_MULTI_EM_SQL = _count_in_mode_sql("n_em")

WRITE_COUNT_MATRIX_SQL = f"""
SELECT sample_id, feature_no, dense_rank() OVER (PARTITION BY sample_id ORDER BY cb) AS barcode_no,
       gene_id, cb, n_molecules
FROM ({COUNT_UNIQUE_MATRIX_SQL})
JOIN (SELECT DISTINCT gene_id, dense_rank() OVER (ORDER BY gene_id) AS feature_no FROM ({GENE_ROWS_SQL}))
USING (gene_id)
"""

QUANTIFY_ALIGNMENTS_SQL = f"""
WITH matrix AS MATERIALIZED ({multi_gene_counts_sql(assign_genes_sql(BEST_HITS_SQL))}),
barcodes AS (SELECT sample_id, cb, sum(n_unique) AS n_umis FROM matrix WHERE n_unique > 0 GROUP BY ALL)
SELECT sample_id, cb, gene_id, coalesce(is_cell, false) AS is_cell, n_unique, n_uniform, n_prop_unique, n_rescue, n_em
FROM matrix LEFT JOIN ({call_cells_sql("FROM barcodes")}) USING (sample_id, cb)
"""

_PADDED_MIRNAS_SQL = """
SELECT seqname, start_pos - 3 AS start_pos, end_pos + 3 AS end_pos, strand, transcript_id AS gene_id
FROM gene_annotation WHERE feature_type = 'transcript' AND transcript_biotype = 'miRNA' AND transcript_id IS NOT NULL
"""

COUNT_MIRNA_MATRIX_SQL = f"""
SELECT * RENAME (gene_id AS mirna_id) FROM ({_count_in_mode_sql("n_uniform", assign_genes_sql(BEST_HITS_SQL, _PADDED_MIRNAS_SQL))})
"""
