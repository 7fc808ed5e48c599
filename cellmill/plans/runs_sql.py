"""DuckDB SQL equivalents of the jobs in ``runs``."""

DISPATCH_RUNS_SQL = """
WITH settings AS (
    SELECT run_id, coalesce(sequencer, 'nextseq') AS sequencer, coalesce(run_module, 'complete') AS run_module,
           coalesce(barcode_mismatches, 1) AS barcode_mismatches, coalesce(write_fastq, false) AS write_fastq
    FROM sequencing_runs
), marked AS (
    SELECT *, CASE
        WHEN run_id NOT IN (SELECT run_id FROM basecall_files UNION SELECT run_id FROM cluster_reads)
            AND NOT EXISTS (FROM (SELECT DISTINCT file_path FROM fastq_lines)
                            WHERE starts_with(file_path, run_id || '/')) THEN 'no_input'
        WHEN sequencer NOT IN ('nextseq', 'miseq') THEN 'bad_sequencer'
        WHEN run_module NOT IN ('complete', 'demux', 'fastq') THEN 'bad_module'
        WHEN run_module <> 'fastq' AND run_id NOT IN (SELECT run_id FROM sample_manifest) THEN 'no_sheet'
        ELSE 'ok' END AS status
    FROM settings
)
SELECT *, status = 'ok' AND run_module <> 'fastq' AS do_demux, status = 'ok' AND run_module <> 'demux' AS do_quantify
FROM marked
"""

VALIDATE_MANIFEST_SQL = """
WITH collisions AS (
    SELECT a.run_id, count(*) AS n_pairs
    FROM sample_manifest a
    JOIN sample_manifest b ON a.run_id = b.run_id AND a.row_no < b.row_no AND length(a.index_seq) = length(b.index_seq)
    LEFT JOIN sequencing_runs r ON r.run_id = a.run_id
    WHERE len([i FOR i IN range(1, length(a.index_seq) + 1) IF a.index_seq[i] <> b.index_seq[i]])
          <= 2 * coalesce(r.barcode_mismatches, 1)
    GROUP BY ALL
), sheets AS (
    SELECT run_id, count(*) AS n_rows,
           count(*) FILTER (project_id IS NULL OR sample_id IS NULL OR index_seq IS NULL) AS n_incomplete,
           bool_or(NOT regexp_full_match(index_seq, '[ACGT]+')) OR count(DISTINCT length(index_seq)) > 1 AS is_bad
    FROM sample_manifest GROUP BY ALL
)
SELECT run_id, n_rows, n_incomplete, coalesce(n_pairs, 0) AS n_collisions,
       CASE WHEN n_incomplete > 0 THEN 'missing_value' WHEN is_bad THEN 'bad_index'
            WHEN n_pairs > 0 THEN 'index_collision' ELSE 'ok' END AS status
FROM sheets LEFT JOIN collisions USING (run_id)
"""

CONVERT_SAMPLE_SHEETS_SQL = r"""
WITH complete AS (
    SELECT run_id, row_no,
           [CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"' ELSE cell END
            FOR cell IN [sample_id, index_seq, project_id]] AS cells
    FROM sample_manifest
    QUALIFY bool_and(project_id IS NOT NULL AND sample_id IS NOT NULL AND index_seq IS NOT NULL)
            OVER (PARTITION BY run_id)
), preamble AS (
    SELECT DISTINCT run_id, [label || ',,,,,,,,,' FOR label IN [
        '[Header]', 'IEMFileVersion', 'Investigator Name', 'Experiment Name', 'Date', 'Workflow', 'Application',
        'Assay', 'Description', 'Chemistry', '', '[Reads]', '', '', '', '[Settings]', '', '[Data]'
    ]] || ['Sample_ID,Sample_Name,Sample_Plate,Sample_Well,I7_Index_ID,index,Sample_Project,Description,,'] AS lines
    FROM complete
)
SELECT run_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM preamble
UNION ALL
SELECT run_id, 19 + row_number() OVER (PARTITION BY run_id ORDER BY row_no),
       cells[1] || ',,,,,' || cells[2] || ',' || cells[3] || ',,,'
FROM complete
"""
