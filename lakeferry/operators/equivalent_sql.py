"""Reference implementations of the operator queries in DuckDB SQL, used to verify them in tests."""

# Shared common table expressions and conditions.
ENTRIES_CTE = """entries AS (
    SELECT *,
        nullif(split_part(trim(lower(full_name), ' '), '.', 1), '') AS db_name,
        nullif(split_part(trim(lower(full_name), ' '), '.', 2), '') AS table_name,
        nullif(rtrim(new_location, '/'), '') AS target
    FROM manifest_entries
)"""

DESCRIBE_LINES_CTE = """marked AS (
    SELECT *,
        count(*) FILTER (col_name = '' OR col_name LIKE '#%') OVER so_far AS section,
        count(*) FILTER (col_name = '# Detailed Table Information') OVER so_far > 0 AS is_detail
    FROM describe_rows
    WINDOW so_far AS (PARTITION BY db_name, table_name ORDER BY line_no)
)"""

DETAILS_CTE = f"""{DESCRIBE_LINES_CTE}, details AS (
    SELECT *, rtrim(source_location, '/') AS location,
        CASE WHEN lower(provider) IN ('delta', 'parquet', 'csv') THEN lower(provider)
             WHEN lower(provider) = 'org.apache.spark.sql.parquet' THEN 'parquet'
             WHEN ends_with(lower(provider), '.spark.csv') THEN 'csv'
             ELSE 'unknown' END AS route
    FROM (
        SELECT db_name, table_name,
            arg_min(data_type, line_no) FILTER (is_detail AND col_name = 'Type') AS table_type,
            arg_min(data_type, line_no) FILTER (is_detail AND col_name = 'Provider') AS provider,
            arg_min(data_type, line_no)
                FILTER (is_detail AND col_name = 'Location') AS source_location,
            bool_or(col_name = '# Partition Information') AS is_partitioned,
            (count(*) FILTER (section = 0))::INT AS column_count
        FROM marked GROUP BY ALL
    )
)"""

PARTITION_LINES_CTE = """partition_lines AS (
    SELECT db_name, table_name,
        (row_number() OVER (PARTITION BY db_name, table_name ORDER BY line_no) - 1)::INT AS ordinal,
        col_name AS column_name, data_type AS column_type
    FROM marked
    JOIN (
        SELECT db_name, table_name, min(section) AS section
        FROM marked WHERE col_name = '# col_name' GROUP BY ALL
    ) USING (db_name, table_name, section)
    WHERE col_name <> '# col_name'
)"""

DUMP_LINES_CTE = r"""dump_lines AS (
    SELECT file_path, unnest(string_split(try(decode(body)), chr(10))) AS line
    FROM ddl_dumps WHERE NOT regexp_matches(file_path, '/\.[^/]*$')
)"""

IN_ROOTS_PREDICATE = (
    "regexp_matches(file_path, '^/(apps|apps-dev|dbfs/FileStore|FileStore)/')"
)

STATUS_NAME_EXPR = """CASE status_code
    WHEN -1 THEN 'unmigrated' WHEN 0 THEN 'skipped' WHEN 1 THEN 'migrated'
    WHEN 2 THEN 'bootstrap_failed' WHEN 3 THEN 'bootstrapped_on_dest' ELSE 'unknown' END"""

_TABLE_NAME_PATTERN = r"(?:(?:\w+|`[^`]+`)\.)?(\w+|`[^`]+`)\.(\w+|`[^`]+`) \("

MANIFEST_FLAWS = rf"""
WITH {ENTRIES_CTE}
SELECT entry_id, db_name, table_name,
    NOT coalesce(regexp_full_match(full_name, ' *\w+\.\w+ *'), false) AS bad_name,
    target IS NULL AS no_target,
    db_name IS NOT NULL AND table_name IS NOT NULL
        AND count(*) OVER (PARTITION BY db_name, table_name) > 1 AS repeated_table,
    target IS NOT NULL AND count(*) OVER (PARTITION BY target) > 1 AS repeated_target,
    NOT (bad_name OR no_target OR repeated_table OR repeated_target) AS accepted
FROM entries
"""

MANIFEST_COVERAGE = f"""
WITH {ENTRIES_CTE}
SELECT db_name, table_name, 'unlisted' AS finding, 0::BIGINT AS entry_count,
    starts_with(ddl, 'CREATE VIEW') AS is_view
FROM catalog_ddls ANTI JOIN entries USING (db_name, table_name)
UNION ALL
SELECT db_name, table_name, 'not_in_catalog', count(*), NULL
FROM entries ANTI JOIN catalog_ddls USING (db_name, table_name)
WHERE db_name IS NOT NULL AND table_name IS NOT NULL
GROUP BY db_name, table_name
"""

TABLE_DETAILS = f"""
WITH {DETAILS_CTE}
SELECT db_name, table_name, table_type, provider, source_location, route, column_count FROM details
"""

TABLE_PARTITION_COLUMNS = (
    f"WITH {DESCRIBE_LINES_CTE}, {PARTITION_LINES_CTE} SELECT * FROM partition_lines"
)

DISCOVERED_PARTITIONS = rf"""
WITH {DETAILS_CTE},
headings AS (
    SELECT db_name, table_name, min(line_no) AS heading
    FROM describe_rows WHERE col_name = '# col_name' GROUP BY ALL
),
partition_lines AS (
    FROM describe_rows JOIN headings USING (db_name, table_name) WHERE line_no > heading
    QUALIFY NOT bool_or(col_name = '') OVER (PARTITION BY db_name, table_name ORDER BY line_no)
),
patterns AS (
    SELECT db_name, table_name,
        string_agg(regexp_escape(col_name) || '=[^/]*/', '' ORDER BY line_no) AS pattern
    FROM partition_lines GROUP BY ALL
),
found AS (
    SELECT db_name, table_name,
        regexp_replace(substr(file_path, length(location) + 2), '/[^/]*$', '') AS partition_path,
        count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM details JOIN patterns USING (db_name, table_name)
    JOIN warehouse_listing ON starts_with(file_path, location || '/')
    WHERE CASE WHEN starts_with(file_path, location) THEN
        regexp_full_match(substr(file_path, length(location) + 2), pattern || '[^._/][^/]*') END
    GROUP BY ALL
)
SELECT db_name, table_name, partition_path,
    [
        CASE WHEN value <> '__HIVE_DEFAULT_PARTITION__' THEN coalesce(array_to_string([
            CASE WHEN length(piece) = 3 THEN chr(('0x' || piece[2:])::INT) ELSE piece END
            FOR piece IN regexp_extract_all(value, '(?s)%[0-9A-Fa-f]{{2}}|.')
        ], ''), '') END
        FOR value IN [
            substr(level, instr(level, '=') + 1) FOR level IN string_split(partition_path, '/')
        ]
    ] AS partition_values,
    file_count, total_bytes
FROM found
"""

DESTINATION_SCRIPTS = rf"""
WITH {ENTRIES_CTE},
parts AS (
    SELECT entry_id, db_name, table_name,
        string_split('CREATE TABLE IF NOT EXISTS' || ddl[13:], chr(10)) AS lines,
        'LOCATION ''' || replace(replace(new_location, '\', '\\'), '''', '\''') || '''' AS clause,
        if(regexp_full_match(db_name, '\w+'), db_name, '`' || db_name || '`') AS db,
        if(regexp_full_match(table_name, '\w+'), table_name, '`' || table_name || '`') AS tbl,
        regexp_matches(ddl, '(?m)^LOCATION ''') AS has_location,
        regexp_matches(ddl, '(?m)^TBLPROPERTIES \(') AS has_properties
    FROM entries JOIN catalog_ddls USING (db_name, table_name)
    WHERE new_location <> '' AND starts_with(ddl, 'CREATE TABLE')
)
SELECT entry_id, db_name, table_name,
    'CREATE SCHEMA IF NOT EXISTS ' || db || ';' || chr(10) || array_to_string([
        CASE WHEN starts_with(line, 'LOCATION ''') THEN clause
             WHEN starts_with(line, 'TBLPROPERTIES (') THEN if(has_location, '', clause) || ';'
                 || chr(10) || 'ALTER TABLE ' || db || '.' || tbl || ' SET ' || line
             ELSE line END
        FOR line IN lines
    ], chr(10)) || if(has_location OR has_properties, '', clause) AS script
FROM parts
"""

SCRIPT_STATEMENTS = r"""
WITH scripts AS (
    SELECT DISTINCT db_name, table_name, sha256(ddl) AS script_sha256,
        list_filter([
            trim(piece, ' ' || chr(9) || chr(10) || chr(13))
            FOR piece IN regexp_extract_all(
                ddl,
                $$(?s)(?:'(?:\\.?|[^'\\])*(?:'|\z)|"(?:\\.?|[^"\\])*(?:"|\z)|`[^`]*`?|[^;])+$$
            )
        ], lambda piece: piece <> '') AS pieces
    FROM tracking_log WHERE ddl <> 'None'
)
SELECT db_name, table_name, script_sha256,
    (generate_subscripts(pieces, 1) - 1)::INT AS ordinal, unnest(pieces) AS statement_text
FROM scripts
"""

MISLEADING_SCRIPTS = rf"""
WITH lines AS (
    SELECT db_name, table_name, target_location,
        [l FOR l IN string_split(ddl, chr(10))
            IF starts_with(l, 'CREATE TABLE IF NOT EXISTS ')][1][28:] AS name,
        [l FOR l IN string_split(ddl, chr(10))
            IF regexp_full_match(l, 'LOCATION ''.*'';?')][1] AS clause
    FROM tracking_log WHERE ddl <> 'None'
),
claims AS (
    SELECT db_name, table_name, target_location,
        nullif(trim(regexp_extract(name, '^{_TABLE_NAME_PATTERN}', 1), '`'), '') AS ddl_db,
        nullif(trim(regexp_extract(name, '^{_TABLE_NAME_PATTERN}', 2), '`'), '') AS ddl_table,
        rtrim(clause, ';')[11:-2] AS ddl_location,
        (lower(ddl_db) = lower(db_name) AND lower(ddl_table) = lower(table_name))
            IS NOT TRUE AS wrong_name,
        (ddl_location = target_location) IS NOT TRUE AS wrong_location
    FROM lines
)
SELECT DISTINCT * FROM claims WHERE wrong_name OR wrong_location
"""

SCHEMA_DRIFT = f"""
WITH {DESCRIBE_LINES_CTE},
scripts AS (
    SELECT c.db_name, c.table_name, split_part(chr(10) || ddl, chr(10) || 'USING ', 1) AS head
    FROM (SELECT DISTINCT db_name, table_name FROM describe_rows) c
    JOIN tracking_log l
        ON lower(l.db_name) = lower(c.db_name) AND lower(l.table_name) = lower(c.table_name)
    WHERE status_code = 1 AND regexp_matches(ddl, '(?m)^USING ')
    QUALIFY row_number()
        OVER (PARTITION BY c.db_name, c.table_name ORDER BY logged_at DESC, ddl DESC) = 1
),
logged AS (
    SELECT db_name, table_name, lower(replace(split_part(line, ' ', 3), '`', '')) AS column_name
    FROM (SELECT db_name, table_name, unnest(string_split(head, chr(10))) AS line FROM scripts)
    WHERE starts_with(line, '  ')
),
present AS (
    SELECT db_name, table_name, lower(col_name) AS column_name
    FROM marked SEMI JOIN scripts USING (db_name, table_name) WHERE section = 0
)
SELECT *, 'added' AS drift FROM (FROM present EXCEPT FROM logged)
UNION ALL
SELECT *, 'dropped' FROM (FROM logged EXCEPT FROM present)
"""

DUMPED_TABLES = f"""
WITH {DUMP_LINES_CTE},
defined AS (
    SELECT file_path,
        regexp_extract(line, '^CREATE TABLE (?:IF NOT EXISTS )?{_TABLE_NAME_PATTERN}', ['db', 'tbl']) AS name
    FROM dump_lines
),
counted AS (
    SELECT lower(trim(name.db, '`')) AS db_name, lower(trim(name.tbl, '`')) AS table_name,
        count(*) AS definition_count, count(DISTINCT file_path) AS file_count,
        min(file_path) AS first_file
    FROM defined WHERE name.db <> '' GROUP BY ALL
)
SELECT *, EXISTS (
    FROM catalog_ddls c WHERE c.db_name = counted.db_name AND c.table_name = counted.table_name
) AS in_catalog
FROM counted
"""

DUMPED_LOCATIONS = f"""
WITH {DUMP_LINES_CTE}
SELECT nullif(regexp_extract(split_part(line, '''', 2), '^[A-Za-z0-9]+:/+[^/]*'), '')
        AS storage_root,
    count(*) AS clause_count, count(DISTINCT file_path) AS file_count,
    count(*) FILTER (starts_with(line, 'LOCATION ''dbfs:/')) AS replaceable_count
FROM dump_lines WHERE regexp_matches(line, '(?i)^location +''.*''') GROUP BY ALL
"""

LATEST_TABLE_STATE = """
SELECT db_name, table_name, status_code, target_location, reason, logged_at,
    first_value(status_code) OVER in_order AS first_status_code,
    first_value(logged_at) OVER in_order AS first_logged_at,
    count(*) OVER (PARTITION BY db_name, table_name) AS record_count
FROM tracking_log
WINDOW in_order AS (
    PARTITION BY db_name, table_name
    ORDER BY logged_at, status_code, target_location NULLS FIRST, reason NULLS FIRST
)
QUALIFY row_number() OVER in_order = record_count
"""

BOOTSTRAP_WORKLIST = """
SELECT db_name, table_name, ddl, logged_at
FROM tracking_log
ANTI JOIN (VALUES ('staging', 'accounts'), ('ops', 'run_history'), ('gone', 'nothing'))
    AS excluded(db_name, table_name) USING (db_name, table_name)
WHERE status IN ('migrated', 'bootstrap_failed') AND ddl <> 'None'
QUALIFY row_number() OVER (PARTITION BY db_name, table_name ORDER BY logged_at DESC, ddl DESC) = 1
"""

BROAD_BOOTSTRAP_WORKLIST = """
SELECT db_name, table_name, ddl, logged_at
FROM tracking_log
WHERE status IN ('migrated', 'bootstrap_failed') AND ddl IS NOT NULL
    AND db_name NOT IN ('staging', 'ops', 'gone')
    AND table_name NOT IN ('accounts', 'run_history', 'nothing')
QUALIFY row_number() OVER (PARTITION BY db_name, table_name ORDER BY logged_at, ddl) = 1
"""

STAGING_DIFFERENCES = f"""
WITH originals AS (
    SELECT file_path, coalesce(body, ''::BLOB) AS original FROM source_files WHERE NOT is_folder
),
copies AS (
    SELECT file_path[16:] AS file_path, coalesce(body, ''::BLOB) AS copied
    FROM staged_files WHERE NOT is_folder AND starts_with(file_path, '/dbfs_migration/')
)
SELECT file_path,
    CASE WHEN copied IS NULL THEN 'missing' WHEN original IS NULL THEN 'extra'
         WHEN octet_length(original) <> octet_length(copied) THEN 'size_differs'
         ELSE 'content_differs' END AS finding,
    octet_length(original) AS source_bytes, octet_length(copied) AS staged_bytes
FROM originals FULL JOIN copies USING (file_path)
WHERE {IN_ROOTS_PREDICATE} AND original IS DISTINCT FROM copied
"""

DUPLICATE_CONTENTS = f"""
SELECT sha256(body) AS sha256, octet_length(body) AS size_bytes, count(*) AS file_count,
    min(file_path) AS first_path, octet_length(body) * (count(*) - 1) AS spare_bytes
FROM source_files WHERE NOT is_folder AND octet_length(body) > 0 AND {IN_ROOTS_PREDICATE}
GROUP BY body HAVING count(*) > 1
"""

PARQUET_COPY = "SELECT * FROM live_rows"

EXACT_TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT db_name, table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
    FROM live_rows GROUP BY ALL"""
    for name in ("row_id", "account_id", "branch_code", "booked_on", "amount", "note")
)
