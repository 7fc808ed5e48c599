"""DuckDB SQL reference queries for the jobs in ``catalogues``."""

_FEATURES_SQL = r"""
SELECT catalogue, line_no, f[1] AS seqname, nullif(f[2], '.') AS source_name, f[3] AS feature_type,
       try_cast(f[4] AS BIGINT) AS start_pos, try_cast(f[5] AS BIGINT) AS end_pos,
       CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN f[6]::DOUBLE END AS score,
       CASE WHEN f[7] IN ('+', '-') THEN f[7] END AS strand,
       CASE WHEN f[8] IN ('0', '1', '2') THEN f[8]::INT END AS phase, f[9] AS ninth
FROM (SELECT *, split(line_text, chr(9)) AS f FROM catalogue_lines WHERE line_text NOT LIKE '#%')
WHERE len(f) = 9 AND regexp_full_match(f[4] || ' ' || f[5], '[0-9]{1,18} [0-9]{1,18}') AND start_pos <= end_pos
"""

READ_GFF3_FEATURES_SQL = f"""
SELECT * EXCLUDE (ninth), flatten([
    [concat(left(piece, instr(piece, '=')), array_to_string(
        [CASE WHEN length(token) = 3 THEN chr(('0x' || token[2:])::INT) ELSE token END
         FOR token IN regexp_extract_all(raw, '(?s)%[0-7][0-9A-Fa-f]|.')], ''))
     FOR raw IN split(piece[instr(piece, '=') + 1:], ',')]
    FOR piece IN [trim(padded, ' ') FOR padded IN split(ninth, ';')] IF contains(piece, '=')
]) AS attrs
FROM ({_FEATURES_SQL}) WHERE catalogue <> 'gencode'
"""

READ_GTF_FEATURES_SQL = rf"""
SELECT * EXCLUDE (catalogue, ninth),
       [replace(regexp_replace(found, ' +', '='), '"', '')
        FOR found IN regexp_extract_all(ninth, '[A-Za-z0-9_]+ +("[^"]*"|[^ ";]+)')] AS attrs
FROM ({_FEATURES_SQL}) WHERE catalogue = 'gencode'
"""


def with_attributes_sql(features: str, **attribute_keys: str) -> str:
    """Build a query that adds the first value of each attribute key to the features as a column."""
    columns = (
        f"[pair[{len(key) + 2}:] FOR pair IN attrs IF starts_with(pair, '{key}=')][1] AS {column}"
        for column, key in attribute_keys.items()
    )
    return f"SELECT *, {', '.join(columns)} FROM ({features})"


def gff3_catalogue_sql(catalogue: str, **attribute_keys: str) -> str:
    """Build a query for the features of one GFF3 catalogue, with the given attributes as columns."""
    return with_attributes_sql(
        f"FROM ({READ_GFF3_FEATURES_SQL}) WHERE catalogue = '{catalogue}'",
        **attribute_keys,
    )


def make_unique_sql(
    source_sql: str,
    column: str,
    separator: str,
    condition: str = "true",
    order: str = "line_no",
) -> str:
    """Build a query that renames duplicate values of ``column`` by enumerating all candidate suffixes."""
    return f"""
WITH uses AS MATERIALIZED (
    SELECT *, CASE WHEN {condition} THEN {column} END AS stem,
           row_number() OVER (PARTITION BY catalogue, stem ORDER BY {order}) - 1 AS repeat_no
    FROM ({source_sql})
), tries AS (
    SELECT catalogue, stem, unnest(range(1, n_repeats + 1 + n_longer)) AS n
    FROM (
        SELECT repeated.*, count(other.stem) AS n_longer
        FROM (SELECT catalogue, stem, max(repeat_no) AS n_repeats FROM uses WHERE repeat_no > 0 GROUP BY ALL) repeated
        LEFT JOIN uses other ON repeated.stem || '{separator}' = rtrim(other.stem, '0123456789') GROUP BY ALL
    )
), free AS (
    SELECT catalogue, stem, fresh, row_number() OVER (PARTITION BY catalogue, stem ORDER BY n) AS repeat_no
    FROM (SELECT *, stem || '{separator}' || n AS fresh FROM tries) attempt
    WHERE NOT EXISTS (FROM uses WHERE uses.catalogue = attempt.catalogue AND uses.stem = fresh)
)
SELECT uses.* EXCLUDE (stem, repeat_no) REPLACE (coalesce(fresh, {column}) AS {column})
FROM uses LEFT JOIN free USING (catalogue, stem, repeat_no)
"""


_IS_PRECURSOR = "feature_type = 'miRNA_primary_transcript'"
_ALL_LEVELS = "unnest(['gene', 'transcript', 'exon']) AS level"
_LOCATION_COLUMNS = "level AS feature_type, start_pos, end_pos, score, strand, phase"
_UNSCORED_LOCATION_COLUMNS = "level AS feature_type, start_pos, end_pos, NULL::DOUBLE AS score, strand, NULL::INT AS phase"

MAKE_NAMES_UNIQUE_SQL = f"""
SELECT catalogue, line_no, feature_id, unique_id
FROM ({make_unique_sql(with_attributes_sql(READ_GFF3_FEATURES_SQL, feature_id="ID", unique_id="ID"), "unique_id", "_")})
"""

_MIRBASE_SQL = gff3_catalogue_sql(
    "mirbase", id="ID", name="Name", parent="Derives_from", old_id="ID", old_name="Name"
)
RENAMED_PRECURSORS_SQL = make_unique_sql(
    make_unique_sql(_MIRBASE_SQL, "id", "_", _IS_PRECURSOR), "name", "-", _IS_PRECURSOR
)

BUILD_MIRBASE_GTF_SQL = f"""
SELECT line_no, seqname, 'mirbase_v22.1' AS source_name, {_LOCATION_COLUMNS},
       CASE WHEN contains(id, 'MIM') THEN parent ELSE id END AS gene_id, gene_name, 'pre_miRNA' AS gene_biotype,
       CASE WHEN contains(id, 'MIM') THEN id END AS transcript_id, CASE WHEN is_mature THEN name END AS transcript_name,
       CASE WHEN level <> 'gene' THEN 'miRNA' END AS transcript_biotype,
       CASE WHEN level = 'exon' THEN transcript_id || '.e' END AS exon_id
FROM (
    SELECT *, contains(name, '-miR-') OR regexp_matches(name, '(?s)-let-.*[0-9]p') AS is_mature,
           last_value(CASE WHEN NOT is_mature THEN name END IGNORE NULLS) OVER (ORDER BY line_no) AS gene_name,
           unnest(CASE WHEN {_IS_PRECURSOR} THEN ['gene'] WHEN feature_type = 'miRNA' THEN ['transcript', 'exon']
                       ELSE ['transcript'] END) AS level
    FROM ({make_unique_sql(RENAMED_PRECURSORS_SQL, "name", "_")})
)
"""

_ALIASES_SQL = f"""
SELECT *, unnest(aliases) AS accession, generate_subscripts(aliases, 1)::INT AS alias_no
FROM (SELECT *, [pair[7:] FOR pair IN attrs IF starts_with(pair, 'Alias=')] AS aliases
      FROM ({gff3_catalogue_sql("mirgenedb", id="ID")}))
"""

BUILD_MIRGENEDB_GTF_SQL = f"""
SELECT line_no, alias_no, seqname, 'mirgenedb_v2.1' AS source_name, {_LOCATION_COLUMNS},
       gene_id, gene_name, 'pre_miRNA' AS gene_biotype,
       CASE WHEN contains(accession, 'MIM') THEN accession END AS transcript_id,
       CASE WHEN NOT contains(id, '_pre') THEN id END AS transcript_name, 'miRNA' AS transcript_biotype,
       CASE WHEN level = 'exon' THEN transcript_id || '.e' END AS exon_id
FROM (
    SELECT *, last_value(CASE WHEN NOT contains(accession, 'MIM') THEN accession END IGNORE NULLS)
                  OVER so_far AS gene_id,
           last_value(CASE WHEN contains(id, '_pre') THEN id END IGNORE NULLS) OVER so_far AS gene_name,
           unnest(CASE feature_type WHEN 'pre_miRNA' THEN ['gene'] WHEN 'miRNA' THEN ['transcript', 'exon']
                       ELSE ['transcript'] END) AS level
    FROM ({make_unique_sql(_ALIASES_SQL, "accession", ".", order="line_no, alias_no")})
    WINDOW so_far AS (ORDER BY line_no, alias_no)
)
"""

BUILD_MATURE_MIRNA_GTF_SQL = f"""
SELECT catalogue, line_no, alias_no, seqname, source_name, level AS feature_type,
       start_pos - 3 AS start_pos, end_pos + 3 AS end_pos, score, strand, phase,
       mature.transcript_id AS gene_id, mature.transcript_name AS gene_name, 'mature_miRNA' AS gene_biotype,
       CASE WHEN level <> 'gene' THEN mature.transcript_id || '.t' END AS transcript_id,
       CASE WHEN level <> 'gene' THEN mature.transcript_name || 't' END AS transcript_name,
       'miRNA' AS transcript_biotype, CASE WHEN level = 'exon' THEN mature.transcript_id || '.e' END AS exon_id
FROM (
    SELECT *, {_ALL_LEVELS} FROM (
        SELECT 'mirbase' AS catalogue, 1 AS alias_no, * FROM ({BUILD_MIRBASE_GTF_SQL})
        UNION ALL BY NAME SELECT 'mirgenedb' AS catalogue, * FROM ({BUILD_MIRGENEDB_GTF_SQL})
    ) WHERE feature_type = 'transcript' AND transcript_id IS NOT NULL
) mature
"""

_DASHR_SQL = f"FROM ({gff3_catalogue_sql('dashr', id='ID', accession='ncbiAccession')}) WHERE NOT contains(seqname, '_')"

TRNA_FRAGMENT_GENES_SQL = f"""
SELECT line_no, seqname, 'dashr_v2' AS source_name, level AS feature_type,
       CASE level WHEN 'gene' THEN low ELSE start_pos END AS start_pos,
       CASE level WHEN 'gene' THEN high ELSE end_pos END AS end_pos, NULL::DOUBLE AS score, strand, NULL::INT AS phase,
       gene_id, gene_id AS gene_name, 'tRNA' AS gene_biotype,
       CASE WHEN level <> 'gene' THEN id END AS transcript_id, transcript_id AS transcript_name,
       CASE WHEN level <> 'gene' THEN 'tRNA' END AS transcript_biotype,
       CASE WHEN level = 'exon' THEN id || '.e' END AS exon_id
FROM (
    SELECT *, regexp_replace(id, '-tRF[53]', '', 'g') AS gene_id,
           min(start_pos) OVER (PARTITION BY gene_id) AS low, max(end_pos) OVER (PARTITION BY gene_id) AS high,
           {_ALL_LEVELS}
    FROM ({_DASHR_SQL}) WHERE feature_type IN ('tRF5', 'tRNA', 'tRF3')
) part WHERE level <> 'gene' OR part.feature_type = 'tRF5'
"""

_PIRNA_LOCI_SQL = f"FROM ({_DASHR_SQL}) WHERE feature_type = 'piRNA'"

PIRNA_GENES_SQL = f"""
SELECT line_no, seqname, 'dashr_v2' AS source_name, {_UNSCORED_LOCATION_COLUMNS},
       accession AS gene_id, replace(id, 'piR', 'pir') AS gene_name, 'piRNA' AS gene_biotype,
       CASE WHEN level <> 'gene' THEN accession || '.t' END AS transcript_id,
       CASE WHEN level <> 'gene' THEN id END AS transcript_name,
       CASE WHEN level <> 'gene' THEN 'tRNA' END AS transcript_biotype,
       CASE WHEN level = 'exon' THEN accession || '.e' END AS exon_id
FROM (SELECT *, {_ALL_LEVELS} FROM ({make_unique_sql(make_unique_sql(_PIRNA_LOCI_SQL, "id", "_"), "accession", "_")}))
"""

_GENCODE_SQL = with_attributes_sql(
    READ_GTF_FEATURES_SQL,
    gene_id="gene_id",
    gene_name="gene_name",
    gene_biotype="gene_type",
    transcript_id="transcript_id",
    transcript_name="transcript_name",
    transcript_biotype="transcript_type",
    exon_id="exon_id",
)

BUILD_GENCODE_GTF_SQL = f"""
SELECT * EXCLUDE (attrs) FROM ({_GENCODE_SQL})
WHERE NOT list_has_any(attrs, ['tag=readthrough_transcript', 'tag=PAR'])
  AND coalesce(gene_biotype, '') NOT IN ('miRNA', 'artifact', 'TEC')
"""

BUILD_REFSEQ_RRNA_GTF_SQL = f"""
WITH refseq AS ({gff3_catalogue_sql("refseq", on_chromosome="chromosome", kind="gene_biotype", xref="Dbxref", name="gene")})
SELECT line_no, 'chr' || chromosome AS seqname, source_name, {_UNSCORED_LOCATION_COLUMNS},
       replace(xref, 'GeneID:', '') AS gene_id, name AS gene_name, 'rRNA' AS gene_biotype,
       CASE WHEN level <> 'gene' THEN gene_id || '.t' END AS transcript_id,
       CASE WHEN level <> 'gene' THEN name END AS transcript_name,
       CASE WHEN level <> 'gene' THEN 'rRNA' END AS transcript_biotype,
       CASE WHEN level = 'exon' THEN gene_id || '.t.e' END AS exon_id
FROM (SELECT *, {_ALL_LEVELS} FROM refseq WHERE source_name = 'BestRefSeq' AND kind = 'rRNA')
JOIN (SELECT DISTINCT seqname, on_chromosome AS chromosome FROM refseq WHERE chromosome <> 'Unknown') USING (seqname)
"""

REFSEQ_CONTIG_MAP_SQL = f"""
SELECT DISTINCT seqname AS accession, chromosome, count(*) OVER (PARTITION BY seqname) AS n_features
FROM ({gff3_catalogue_sql("refseq", chromosome="chromosome")}) QUALIFY chromosome <> 'Unknown'
"""

BUILD_DASHR_GTF_SQL = f"""
SELECT row_number() OVER (ORDER BY part, line_no, list_position(['gene', 'transcript', 'exon'], feature_type))
           AS sort_no,
       concat_ws(chr(9), seqname, source_name, feature_type, start_pos, end_pos, '.', coalesce(strand, '.'), '.',
           concat_ws(' ', 'gene_id "' || gene_id || '";', 'gene_name "' || gene_name || '";',
               'gene_biotype "' || gene_biotype || '";', 'transcript_id "' || transcript_id || '";',
               'transcript_biotype "' || transcript_biotype || '";', 'transcript_name "' || transcript_name || '";',
               'exon_id "' || exon_id || '"')) AS line_text
FROM (SELECT 1 AS part, * FROM ({PIRNA_GENES_SQL}) UNION ALL SELECT 2, * FROM ({TRNA_FRAGMENT_GENES_SQL}))
"""

RESOLVE_FEATURE_PARENTS_SQL = f"""
WITH RECURSIVE features AS MATERIALIZED (
    SELECT catalogue, line_no, feature_id, list_distinct(
        [pair[instr(pair, '=') + 1:] FOR pair IN attrs IF split(pair, '=')[1] IN ('Parent', 'Derives_from')]) AS names
    FROM ({with_attributes_sql(READ_GFF3_FEATURES_SQL, feature_id="ID")})
), links AS MATERIALIZED (
    SELECT child.catalogue, child.line_no, min(parent.line_no) AS parent_line
    FROM (SELECT catalogue, line_no, unnest(names) AS name FROM features) child
    JOIN features parent ON parent.catalogue = child.catalogue AND parent.feature_id = name
    GROUP BY child.catalogue, child.line_no, name
), ancestry(catalogue, line_no, ancestor, depth) USING KEY (catalogue, line_no, ancestor) AS (
    SELECT *, 1 FROM links
    UNION
    SELECT DISTINCT links.catalogue, links.line_no, above.ancestor, above.depth + 1
    FROM links JOIN ancestry above ON above.catalogue = links.catalogue AND above.line_no = parent_line
    ANTI JOIN recurring.ancestry known
        ON known.catalogue = links.catalogue AND known.line_no = links.line_no AND known.ancestor = above.ancestor
), reached AS (
    SELECT path.catalogue, path.line_no, bool_or(loop.line_no IS NOT NULL) AS meets_loop,
           min({{depth: path.depth, line_no: above.line_no, id: feature_id}}) FILTER (len(names) = 0) AS root
    FROM (FROM ancestry UNION ALL SELECT catalogue, line_no, line_no, 0 FROM features) path
    JOIN features above ON above.catalogue = path.catalogue AND above.line_no = path.ancestor
    LEFT JOIN (FROM ancestry WHERE line_no = ancestor) loop
        ON loop.catalogue = path.catalogue AND loop.line_no = path.ancestor
    GROUP BY ALL
)
SELECT catalogue, line_no, feature_id, len(names)::INT AS n_parents, (n_parents - coalesce(n, 0))::INT AS n_missing,
       CASE WHEN n_parents = 0 THEN 'root' WHEN root.depth > 0 THEN 'child' WHEN meets_loop THEN 'cycle'
            ELSE 'orphan' END AS status,
       root.depth, root.line_no AS root_line_no, root.id AS root_id
FROM features JOIN reached USING (catalogue, line_no)
LEFT JOIN (SELECT catalogue, line_no, count(*) AS n FROM links GROUP BY ALL) USING (catalogue, line_no)
"""
