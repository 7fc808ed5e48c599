"""DuckDB SQL equivalents of the ``quantify`` jobs."""

from collections.abc import Callable

from cellmill.plans.basecalls_sql import DEMUX_RUN_SQL
from cellmill.plans.cells_sql import BARCODE_RANK_SQL
from cellmill.plans.counts_sql import gene_sets, multi_gene_counts_sql
from cellmill.plans.demux_sql import LIBRARY_READS_SQL
from cellmill.plans.fastq_sql import MERGE_FASTQ_MATES_SQL
from cellmill.plans.mapping_sql import best_gapped_matches, best_matches
from cellmill.plans.reads_sql import corrected, trim_reads_sql
from cellmill.plans.reports_sql import FEATURE_STATS_SQL, LIBRARY_SUMMARY_SQL
from cellmill.plans.runs_sql import DISPATCH_RUNS_SQL, VALIDATE_MANIFEST_SQL


def _quantify_sql(
    reads: str, build_alignment_sql: Callable[[str], str] = best_matches
) -> str:
    return f"""
WITH kept AS MATERIALIZED ({corrected(trim_reads_sql(reads))}),
hits AS (FROM ({build_alignment_sql("FROM kept")}) WHERE nh <= 50),
with_genes AS (FROM kept JOIN ({gene_sets("FROM hits", "insert_seq")}) USING (insert_seq))
SELECT run_id, sample_id, cb, gene_id, n_unique, n_uniform AS n_total
FROM ({multi_gene_counts_sql("FROM with_genes", "run_id, sample_id, cb")})
"""


FASTQ_READS_SQL = f"""
SELECT run_id, sample_id, bc_seq AS r1, '' AS r2, cdna_seq AS r3, cdna_qual AS r3_qual,
       row_number() OVER (ORDER BY run_id, project_id, sample_id, read_name) AS read_id
FROM ({MERGE_FASTQ_MATES_SQL}) WHERE project_id <> 'Undetermined'
"""

BASECALL_READS_SQL = f"""
SELECT run_id, sample_id, r1, r2, r3, r3_qual, row_number() OVER (ORDER BY run_id, lane, tile, cluster_no) AS read_id
FROM ({DEMUX_RUN_SQL}) JOIN sequencing_runs USING (run_id)
WHERE index_mismatches IS NOT NULL AND coalesce(run_module, 'complete') = 'complete'
"""

QUANTIFY_READS_SQL = _quantify_sql(LIBRARY_READS_SQL)
QUANTIFY_WITH_INDELS_SQL = _quantify_sql(LIBRARY_READS_SQL, best_gapped_matches)
QUANTIFY_FASTQ_SQL = _quantify_sql(FASTQ_READS_SQL)
COMPLETE_RUN_SQL = _quantify_sql(BASECALL_READS_SQL)

_LAUNCHED_READS_SQL = f"""
FROM (({BASECALL_READS_SQL}) UNION ALL ({FASTQ_READS_SQL})
      UNION ALL SELECT run_id, sample_id, r1, r2, r3, r3_qual, read_id FROM ({LIBRARY_READS_SQL}))
WHERE run_id IN (SELECT run_id FROM ({DISPATCH_RUNS_SQL}) WHERE do_quantify)
"""

LAUNCH_RUNS_SQL = f"""
WITH planned AS (
    SELECT run.*, sheet.status AS sheet_status, run.status = 'ok' AND coalesce(sheet.status = 'ok', false) AS is_valid,
           list_filter([
               CASE WHEN run_id IN (SELECT run_id FROM basecall_files) AND NOT (is_valid AND do_demux)
                    THEN 'basecall_files' END,
               CASE WHEN run_id IN (SELECT run_id FROM cluster_reads) AND NOT is_valid THEN 'cluster_reads' END,
               CASE WHEN NOT do_quantify AND EXISTS (
                        FROM (SELECT DISTINCT file_path FROM fastq_lines) WHERE starts_with(file_path, run_id || '/'))
                    THEN 'fastq_lines' END], lambda name: name IS NOT NULL) AS unused_inputs
    FROM ({DISPATCH_RUNS_SQL}) run LEFT JOIN ({VALIDATE_MANIFEST_SQL}) sheet USING (run_id)
)
SELECT run_id, run_module,
       CASE WHEN status <> 'ok' THEN status WHEN sheet_status <> 'ok' THEN 'rejected_sheet'
            WHEN unused_inputs <> [] THEN 'unused_input' ELSE 'ok' END AS status,
       sheet_status, do_demux, do_quantify, unused_inputs, count(DISTINCT sample_id) AS n_libraries,
       count(DISTINCT sample_id || cb) AS n_barcodes, round(coalesce(sum(n_total), 0))::BIGINT AS n_molecules
FROM planned LEFT JOIN ({_quantify_sql(_LAUNCHED_READS_SQL)}) USING (run_id) GROUP BY ALL
"""


def with_read_alignments_sql(reads: str, query: str) -> str:
    """Wrap ``query`` so that its ``sam_alignments`` table is derived by aligning the raw ``reads``.

    Within ``query``, ``sample_id`` is a surrogate key for the library, and the trimmed, barcode-corrected reads
    are available as ``own_reads``.
    """
    return f"""
WITH corrected_reads AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY run_id, sample_id) AS library FROM ({corrected(trim_reads_sql(reads))})
), own_reads AS (SELECT * REPLACE (library AS sample_id) FROM corrected_reads),
sam_alignments AS MATERIALIZED (
    SELECT read_id, coalesce(hi, 0) AS hit_no, sample_id, 1 AS batch_no,
           CASE strand WHEN '+' THEN 0 WHEN '-' THEN 16 ELSE 4 END AS sam_flag, seqname, start_pos,
           length(insert_seq) || 'M' AS cigar, nm, score,
           CASE strand WHEN '-' THEN reverse(translate(insert_seq, 'ACGT', 'TGCA')) ELSE insert_seq END AS seq, cb, ur
    FROM own_reads LEFT JOIN (FROM ({best_matches("FROM own_reads")}) WHERE nh <= 50) USING (insert_seq)
)
SELECT named.run_id, named.sample_id, result.* EXCLUDE (sample_id)
FROM ({query}) result
JOIN (SELECT DISTINCT run_id, sample_id, library FROM corrected_reads) named ON result.sample_id = library
"""


WRITE_QC_REPORTS_SQL = with_read_alignments_sql(
    LIBRARY_READS_SQL,
    f"""
SELECT sample_id, 'summary' AS section, metric, metric_value
FROM (SELECT sample_id, COLUMNS(* EXCLUDE (sample_id))::DOUBLE FROM ({LIBRARY_SUMMARY_SQL}))
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (sample_id))))
UNION ALL SELECT sample_id, 'umi', cb_rank::VARCHAR, n_umis FROM ({BARCODE_RANK_SQL})
UNION ALL SELECT sample_id, 'feature', outcome, n_reads FROM ({FEATURE_STATS_SQL})
UNION ALL SELECT sample_id, 'barcode', outcome,
    count(*) FILTER (outcome = if(cb IS NOT NULL AND umi_status IN ('has_n', 'homopolymer'), umi_status, cb_status))
FROM (SELECT *, unnest(['exact', 'corrected', 'ambiguous', 'no_match', 'too_short', 'has_n', 'homopolymer']) AS outcome
      FROM own_reads)
GROUP BY sample_id, outcome
""",
)
