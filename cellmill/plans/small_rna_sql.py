"""DuckDB SQL equivalents of the jobs in ``small_rna``."""

from cellmill.plans.counts_sql import COUNT_MIRNA_MATRIX_SQL
from cellmill.plans.demux_sql import LIBRARY_READS_SQL
from cellmill.plans.features_sql import (
    COUNT_FEATURE_MATRIX_SQL,
    COUNT_ISOMIR_MATRIX_SQL,
)
from cellmill.plans.quantify_sql import (
    FASTQ_READS_SQL,
    BASECALL_READS_SQL,
    with_read_alignments_sql,
)

_MATRICES_SQL = f"""
SELECT sample_id, 'mirna' AS matrix_name, cb, mirna_id AS feature_id, '' AS feature_detail, n_total AS n_molecules
FROM ({COUNT_MIRNA_MATRIX_SQL})
UNION ALL SELECT sample_id, 'feature', cb, group_id, round_name, n_molecules FROM ({COUNT_FEATURE_MATRIX_SQL})
UNION ALL SELECT sample_id, 'isomir', cb, mirna_id, insert_seq, n_isomir FROM ({COUNT_ISOMIR_MATRIX_SQL})
"""

QUANTIFY_SMALL_RNA_SQL = with_read_alignments_sql(LIBRARY_READS_SQL, _MATRICES_SQL)
SMALL_RNA_FROM_FASTQ_SQL = with_read_alignments_sql(FASTQ_READS_SQL, _MATRICES_SQL)
SMALL_RNA_FROM_BASECALLS_SQL = with_read_alignments_sql(
    BASECALL_READS_SQL, _MATRICES_SQL
)
