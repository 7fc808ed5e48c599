"""DuckDB SQL equivalents of the ``fastq`` jobs."""

LABEL_FASTQ_FILES_SQL = r"""
SELECT file_path, parts[1] AS run_id, CASE WHEN len(parts) = 3 THEN parts[2] ELSE 'Undetermined' END AS project_id,
       array_to_string(split(parts[-1], '_')[:-4], '_') AS sample_id, split(parts[-1], '_')[-2] AS segment, n_lines
FROM (SELECT file_path, split(file_path, '/') AS parts, count(*) AS n_lines FROM fastq_lines GROUP BY ALL)
WHERE len(parts) IN (2, 3) AND NOT list_contains(parts, '')
  AND regexp_full_match(parts[-1], '(?s).+_S[0-9]+_R[123]_[0-9]+\.fastq\.gz')
"""

READ_FASTQ_RECORDS_SQL = f"""
SELECT file_path, record_no, split(lines[1], ' ')[1][2:] AS read_name,
       CASE WHEN contains(lines[1], ' ') THEN lines[1][instr(lines[1], ' ') + 1:] END AS read_comment,
       translate(lines[2], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS seq, lines[4] AS qual
FROM (
    SELECT file_path, (line_no + 3) // 4 AS record_no, list(line_text ORDER BY line_no) AS lines
    FROM fastq_lines WHERE file_path IN (SELECT file_path FROM ({LABEL_FASTQ_FILES_SQL})) GROUP BY ALL
)
WHERE len(lines) = 4 AND lines[1] LIKE '@%' AND lines[3] LIKE '+%' AND length(lines[2]) = length(lines[4])
"""

READ_SEGMENTS_SQL = f"""
SELECT run_id, project_id, sample_id, read_name, list(segment ORDER BY segment) AS segments,
       list(seq ORDER BY segment) AS seqs, list(qual ORDER BY segment) AS quals
FROM (
    FROM ({READ_FASTQ_RECORDS_SQL}) JOIN ({LABEL_FASTQ_FILES_SQL}) USING (file_path)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, project_id, sample_id, read_name, segment ORDER BY file_path, record_no)
) GROUP BY ALL
"""

MERGE_FASTQ_MATES_SQL = f"""
SELECT run_id, project_id, sample_id, read_name, seqs[1] || seqs[2] AS bc_seq, quals[1] || quals[2] AS bc_qual,
       seqs[3] AS cdna_seq, quals[3] AS cdna_qual
FROM ({READ_SEGMENTS_SQL}) WHERE len(segments) = 3
"""
