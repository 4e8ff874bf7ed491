"""DuckDB SQL equivalents of the job queries, used as reference results in tests."""

from lakeferry.operators.equivalent_sql import STATUS_NAME_EXPR

APPENDED_LOG = f"""
SELECT nullif(db_name, 'None') AS db_name, nullif(table_name, 'None') AS table_name,
    nullif(ddl, 'None') AS ddl,
    nullif(cloned_table_name_at_source, 'None') AS cloned_table_name_at_source,
    nullif(table_type_at_source, 'None') AS table_type_at_source,
    nullif(target_location, 'None') AS target_location,
    nullif(table_provider, 'None') AS table_provider,
    {STATUS_NAME_EXPR} AS status, status_code, nullif(reason, 'None') AS reason, logged_at
FROM tracking_log
"""

RECONCILED_LOG = """
WITH records AS (
    FROM tracking_log QUALIFY row_number() OVER (
        PARTITION BY db_name, table_name
        ORDER BY logged_at DESC, status_code DESC, ddl DESC NULLS LAST,
            cloned_table_name_at_source DESC NULLS LAST, table_type_at_source DESC NULLS LAST,
            target_location DESC NULLS LAST, table_provider DESC NULLS LAST, status DESC,
            reason DESC NULLS LAST
    ) = 1
),
outcomes AS (
    FROM bootstrap_outcomes QUALIFY row_number() OVER (
        PARTITION BY db_name, table_name
        ORDER BY logged_at DESC, status_code DESC, status DESC, reason DESC NULLS LAST
    ) = 1
)
SELECT r.* EXCLUDE (status, status_code, reason, logged_at),
    coalesce(o.status, r.status) AS status, coalesce(o.status_code, r.status_code) AS status_code,
    coalesce(o.reason, r.reason) AS reason, coalesce(o.logged_at, r.logged_at) AS logged_at
FROM records r LEFT JOIN outcomes o ON o.db_name = r.db_name AND o.table_name = r.table_name
"""

DUMP_FILES = """
WITH dumps AS (
    SELECT '/' || db_name || '.sql' AS file_path, count(*) AS definition_count,
        string_agg(rtrim(ddl, chr(10)) || ';' || chr(10), '' ORDER BY table_name) AS body
    FROM catalog_ddls WHERE ddl IS NOT NULL GROUP BY ALL
)
SELECT file_path, definition_count, strlen(body) AS size_bytes, sha256(body) AS sha256 FROM dumps
"""
