"""DuckDB SQL equivalents of the plan queries, used as reference implementations in tests."""

from lakeferry.operators.equivalent_sql import DETAILS_CTE, ENTRIES_CTE

OWNED_FILES_CTE = """owned AS (
    SELECT location, file_path, size_bytes, modified_at,
        regexp_matches(substr(file_path, length(location) + 1), '/[._]') AS is_overhead
    FROM warehouse_listing
    JOIN (SELECT DISTINCT location FROM details) ON starts_with(file_path, location || '/')
    QUALIFY length(location) = max(length(location)) OVER (PARTITION BY file_path)
)"""

_VIEW_DEPENDENCIES_CTE = r"""objects AS (
    SELECT db_name, table_name, db_name || '.' || table_name AS name, ddl,
        coalesce(starts_with(ddl, 'CREATE VIEW'), false) AS is_view
    FROM catalog_ddls
),
reads AS (
    SELECT DISTINCT reader, named, o.is_view
    FROM (
        SELECT name AS reader,
            lower(unnest(regexp_extract_all(ddl, '(?i)\b(?:from|join)\s+(\w+\.\w+)', 1))) AS named
        FROM objects WHERE is_view
    ) LEFT JOIN objects o ON o.name = named
)"""

MIGRATION_PLAN = f"""
WITH {ENTRIES_CTE}, {DETAILS_CTE}
SELECT entry_id, db_name, table_name, table_type, route,
    replace(nullif(new_location, ''), 's3a://', '/mnt/') AS write_location,
    CASE WHEN route IS NULL THEN 'not_found' WHEN table_type = 'VIEW' THEN 'view'
         WHEN route = 'unknown' THEN 'unknown_provider' WHEN write_location IS NULL THEN 'no_target'
         ELSE 'copy' END AS verdict,
    CASE WHEN verdict = 'copy' AND route = 'delta'
         THEN 'clone_' || db_name || '_' || table_name END AS clone_name
FROM entries LEFT JOIN details USING (db_name, table_name)
"""

NESTED_TARGETS = f"""
WITH {ENTRIES_CTE}
SELECT i.entry_id, i.target, arg_max(o.target, length(o.target)) AS outer_target,
    first(o.entry_id ORDER BY length(o.target) DESC, o.entry_id) AS outer_entry_id,
    count(*) AS outer_entries
FROM entries i JOIN entries o ON starts_with(i.target, o.target || '/')
GROUP BY ALL
"""

TARGETS_OVER_SOURCES = f"""
WITH {DETAILS_CTE},
targets AS (
    SELECT entry_id, rtrim(regexp_replace(new_location, '^s3a://', 'dbfs:/mnt/'), '/') AS t
    FROM manifest_entries WHERE t <> ''
),
sources AS (
    SELECT rtrim(regexp_replace(source_location, '^s3a://', 'dbfs:/mnt/'), '/') AS s
    FROM details WHERE s <> ''
)
SELECT entry_id, count(*) FILTER (s = t) AS equal_sources,
    count(*) FILTER (starts_with(s, t || '/')) AS sources_inside,
    count(*) FILTER (starts_with(t, s || '/')) AS sources_around
FROM targets JOIN sources ON s = t OR starts_with(s, t || '/') OR starts_with(t, s || '/')
GROUP BY ALL
"""

CLONE_NAME_COLLISIONS = f"""
WITH {ENTRIES_CTE}, {DETAILS_CTE}
SELECT db_name, table_name, 'clone_' || db_name || '_' || table_name AS clone_name,
    count(*) OVER (PARTITION BY clone_name) AS table_count
FROM details SEMI JOIN entries USING (db_name, table_name)
WHERE lower(provider) = 'delta'
QUALIFY table_count > 1
"""

RETRY_ENTRIES = f"""
WITH {ENTRIES_CTE}
SELECT entry_id, full_name, new_location,
    CASE WHEN count(status_code) = 0 THEN 'never_tried'
         WHEN bool_or(status_code IN (1, 2, 3)) THEN 'new_target' ELSE 'not_copied' END AS cause
FROM entries e
LEFT JOIN tracking_log l ON lower(l.db_name) = e.db_name AND lower(l.table_name) = e.table_name
GROUP BY entry_id, full_name, new_location
HAVING bool_or(
    status_code IN (1, 2, 3) AND rtrim(target_location, '/') = rtrim(new_location, '/')
) IS NOT TRUE
"""

COPY_WAVES = f"""
WITH {ENTRIES_CTE}, {DETAILS_CTE}, {OWNED_FILES_CTE},
sized AS (
    SELECT db_name, table_name, arg_min(new_location, entry_id) AS new_location,
        coalesce(any_value(bytes), 0)::BIGINT AS total_bytes,
        (row_number() OVER (ORDER BY total_bytes DESC, db_name, table_name) - 1) % 32 AS turn
    FROM entries JOIN details USING (db_name, table_name)
    LEFT JOIN (SELECT location, sum(size_bytes) AS bytes FROM owned GROUP BY ALL) USING (location)
    WHERE entries.new_location <> '' AND location IS NOT NULL
    GROUP BY db_name, table_name
)
SELECT * EXCLUDE (turn), if(turn < 16, turn + 1, 32 - turn)::INT AS wave FROM sized
"""

STALE_COPIES = f"""
WITH {DETAILS_CTE}, {OWNED_FILES_CTE},
copies AS (
    SELECT lower(db_name) AS db, lower(table_name) AS tbl, max(logged_at) AS copied_at
    FROM tracking_log WHERE status_code = 1 GROUP BY ALL
)
SELECT db_name, table_name, copied_at, count(*) AS newer_files,
    sum(size_bytes)::BIGINT AS newer_bytes, max(modified_at) AS last_modified_at
FROM details JOIN copies ON db = lower(db_name) AND tbl = lower(table_name)
JOIN owned USING (location)
WHERE modified_at > copied_at AND NOT is_overhead
GROUP BY ALL
"""

OVERWRITTEN_COPIES = """
WITH writes AS (
    SELECT lower(db_name) AS db_name, lower(table_name) AS table_name,
        rtrim(target_location, '/') AS target, logged_at AS copied_at
    FROM tracking_log
    WHERE status_code = 1 AND db_name IS NOT NULL AND table_name IS NOT NULL AND target <> ''
),
last_copies AS (
    FROM writes QUALIFY row_number() OVER (
        PARTITION BY db_name, table_name ORDER BY copied_at DESC, target DESC
    ) = 1
)
SELECT c.*, w.db_name || '.' || w.table_name AS overwritten_by, w.copied_at AS overwritten_at
FROM last_copies c
JOIN writes w ON w.copied_at > c.copied_at AND starts_with(c.target || '/', w.target || '/')
QUALIFY row_number() OVER (
    PARTITION BY c.db_name, c.table_name ORDER BY overwritten_at DESC, overwritten_by DESC
) = 1
"""

SOURCE_CLEANUP_LIST = f"""
WITH {DETAILS_CTE},
states AS (
    SELECT lower(db_name) AS db, lower(table_name) AS tbl,
        last(status_code ORDER BY logged_at, status_code) AS code
    FROM tracking_log GROUP BY ALL
),
places AS (
    SELECT location, count(*) AS table_count, bool_and(code IS NOT DISTINCT FROM 3) AS finished
    FROM details LEFT JOIN states ON db = lower(db_name) AND tbl = lower(table_name)
    WHERE location IS NOT NULL GROUP BY ALL
),
free AS (
    FROM places p WHERE finished AND NOT EXISTS (
        FROM places u WHERE NOT u.finished AND (
            starts_with(u.location, p.location || '/') OR starts_with(p.location, u.location || '/')
        )
    )
)
SELECT location AS source_location, table_count, count(file_path) AS file_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM free LEFT JOIN warehouse_listing ON starts_with(file_path, location || '/')
GROUP BY ALL
"""

VIEW_CREATION_ORDER = f"""
WITH RECURSIVE {_VIEW_DEPENDENCIES_CTE},
chains(name, depth) AS (
    SELECT name, 1 FROM objects WHERE is_view
    UNION
    SELECT reader, depth + 1 FROM chains JOIN reads ON named = name
    WHERE depth <= (SELECT count(*) FROM objects WHERE is_view)
)
SELECT db_name, table_name,
    (SELECT max(depth) FROM chains c WHERE c.name = o.name
        HAVING max(depth) <= (SELECT count(*) FROM objects WHERE is_view)) AS creation_round,
    (SELECT count(*) FROM reads r WHERE reader = name AND r.is_view)::INT AS views_read,
    (SELECT count(*) FROM reads r WHERE reader = name AND r.is_view IS NULL)::INT AS missing_names
FROM objects o WHERE is_view
"""

BLOCKED_VIEWS = f"""
WITH RECURSIVE {_VIEW_DEPENDENCIES_CTE},
beneath(top, named, is_view) AS (
    FROM reads
    UNION
    SELECT top, r.named, r.is_view FROM beneath b JOIN reads r ON r.reader = b.named
),
arrived AS (
    SELECT lower(db_name || '.' || table_name) AS name FROM tracking_log WHERE status_code = 3
    UNION
    SELECT lower(db_name || '.' || table_name) FROM bootstrap_outcomes WHERE status_code = 3
)
SELECT db_name, table_name, count(named) AS base_count,
    count(named) FILTER (a.name IS NULL) AS pending_count,
    min(named) FILTER (a.name IS NULL) AS first_pending
FROM objects o
LEFT JOIN (FROM beneath WHERE is_view IS NOT TRUE) ON top = o.name
LEFT JOIN arrived a ON a.name = named
WHERE o.is_view GROUP BY ALL
"""

MIGRATION_GROUPS = f"""
WITH RECURSIVE {_VIEW_DEPENDENCIES_CTE},
links AS (
    SELECT unnest([reader, named]) AS one, unnest([named, reader]) AS other
    FROM reads WHERE is_view IS NOT NULL
),
connected(name, member) AS (
    SELECT name, name FROM objects
    UNION
    SELECT name, other FROM connected JOIN links ON one = member
)
SELECT db_name, table_name, group_name,
    count(*) OVER (PARTITION BY group_name) AS group_size,
    count(DISTINCT db_name) OVER (PARTITION BY group_name) AS database_count
FROM objects JOIN (SELECT name, min(member) AS group_name FROM connected GROUP BY ALL) USING (name)
"""

SIMILAR_TABLES = f"""
WITH {DETAILS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS width
    FROM (
        SELECT DISTINCT db_name || '.' || table_name AS name, lower(col_name) AS column_name
        FROM marked JOIN details USING (db_name, table_name)
        WHERE section = 0 AND table_type IS DISTINCT FROM 'VIEW'
    )
    QUALIFY width >= 5
)
SELECT a.name AS first_table, b.name AS second_table,
    count(*) / (a.width + b.width - count(*)) AS similarity
FROM members a JOIN members b ON a.column_name = b.column_name AND a.name < b.name
GROUP BY a.name, b.name, a.width, b.width
HAVING 5 * count(*) >= 4 * (a.width + b.width - count(*))
"""
