"""DuckDB SQL equivalents of the report queries, used as reference implementations in tests."""

from lakeferry.operators.equivalent_sql import (
    DETAILS_CTE,
    ENTRIES_CTE,
    STATUS_NAME_EXPR,
)
from lakeferry.plans.equivalent_sql import OWNED_FILES_CTE

_ATTEMPTS_CTE = "steps AS (SELECT DISTINCT db_name, table_name, logged_at, status_code FROM tracking_log)"

_DAYS_CTE = """days AS (
    SELECT unnest(generate_series(min(logged_at)::DATE, max(logged_at)::DATE, INTERVAL 1 DAY))::DATE
        AS log_date
    FROM tracking_log
)"""

CATALOG_INVENTORY = f"""
WITH {DETAILS_CTE}
SELECT db_name, table_type, route, count(*) AS table_count,
    count(*) FILTER (is_partitioned) AS partitioned_count,
    count(*) FILTER (source_location LIKE 'dbfs:/%' AND source_location NOT LIKE 'dbfs:/mnt/%')
        AS root_storage_count
FROM details GROUP BY ALL
"""

REQUESTS_BY_DATABASE = f"""
WITH {ENTRIES_CTE}
SELECT db_name, count(*) AS entry_count, count(DISTINCT table_name) AS table_count,
    count(*) - count(target) AS without_target
FROM entries GROUP BY ALL
"""

IRREGULAR_NAMES = r"""
SELECT db_name, table_name, array_to_string([
    if(regexp_full_match(piece, '\w+'), piece, '`' || replace(piece, '`', '``') || '`')
    FOR piece IN [db_name, table_name]
], '.') AS quoted_name
FROM catalog_ddls WHERE contains(quoted_name, '`')
"""

MIGRATION_PROGRESS = f"""
WITH {ENTRIES_CTE},
copies AS (
    SELECT lower(db_name) AS db_name, count(*) AS records,
        count(DISTINCT lower(table_name)) AS names
    FROM tracking_log WHERE status_code = 1 AND logged_at > TIMESTAMP '2024-04-01' GROUP BY 1
),
databases AS (
    SELECT db_name, coalesce(requests, 0) AS requested, coalesce(records, 0) AS migrated_records,
        coalesce(names, 0) AS migrated_tables
    FROM (SELECT db_name, count(*) AS requests FROM entries GROUP BY ALL)
    FULL JOIN copies USING (db_name) WHERE db_name <> ''
)
FROM databases
UNION ALL
SELECT NULL, coalesce(sum(COLUMNS(* EXCLUDE (db_name))), 0)::BIGINT FROM databases
"""

STATUS_BY_DATABASE = f"""
WITH states AS (
    SELECT db_name, table_name, last(status_code ORDER BY logged_at, status_code) AS status_code
    FROM tracking_log GROUP BY ALL
)
SELECT db_name, {STATUS_NAME_EXPR} AS status, count(*) AS table_count,
    count(*) / sum(count(*)) OVER (PARTITION BY db_name) AS table_share
FROM states GROUP BY 1, 2
"""

DAILY_STATUS_BACKLOG = f"""
WITH {_DAYS_CTE},
states AS (
    SELECT log_date, last(status_code ORDER BY logged_at, status_code) AS status_code
    FROM days JOIN tracking_log ON logged_at::DATE <= log_date
    GROUP BY log_date, db_name, table_name
)
SELECT log_date, status_code, count(*) AS table_count FROM states GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""
WITH {_ATTEMPTS_CTE},
moves AS (
    SELECT db_name, table_name, lag(status_code) OVER in_order AS from_code, status_code AS to_code,
        epoch_us(logged_at) - epoch_us(lag(logged_at) OVER in_order) AS micros
    FROM steps
    WINDOW in_order AS (PARTITION BY db_name, table_name ORDER BY logged_at, status_code)
)
SELECT from_code, to_code, count(*) AS transition_count,
    count(DISTINCT [db_name, table_name]) AS table_count, avg(micros) / 1e6 AS mean_seconds
FROM moves GROUP BY ALL
"""

BOOTSTRAP_DELAY = """
SELECT o.db_name, o.table_name, o.status_code, o.logged_at, max(c.logged_at) AS copied_at,
    (epoch_us(o.logged_at) - epoch_us(max(c.logged_at))) // 1000000 AS delay_seconds
FROM bootstrap_outcomes o
LEFT JOIN (FROM tracking_log WHERE status_code = 1) c
    ON c.db_name = o.db_name AND c.table_name = o.table_name AND c.logged_at <= o.logged_at
WHERE o.db_name IS NOT NULL AND o.table_name IS NOT NULL
GROUP BY o.db_name, o.table_name, o.status_code, o.logged_at
"""

COMPLETION_FORECAST = f"""
WITH {ENTRIES_CTE}, {_DAYS_CTE},
requests AS (
    SELECT e.db_name, e.table_name, min(logged_at)::DATE AS copied_on
    FROM entries e
    LEFT JOIN (FROM tracking_log WHERE status_code = 1) l
        ON lower(l.db_name) = e.db_name AND lower(l.table_name) = e.table_name
    WHERE e.db_name IS NOT NULL AND e.table_name IS NOT NULL GROUP BY ALL
),
curves AS (
    SELECT db_name, log_date, count(*) FILTER (copied_on <= log_date) AS so_far
    FROM requests JOIN days ON log_date IS NOT NULL GROUP BY ALL
),
slopes AS (
    SELECT db_name, regr_slope(so_far, log_date - DATE '2024-01-01') AS slope
    FROM curves GROUP BY ALL HAVING min(so_far) < max(so_far)
)
SELECT db_name, count(*) AS requested, count(copied_on) AS copied,
    coalesce(any_value(slope), 0) AS tables_per_day,
    if(requested = copied, 0, (requested - copied) / any_value(slope)) AS days_left
FROM requests LEFT JOIN slopes USING (db_name) GROUP BY db_name
"""

FAILURE_REMEDIES = """
WITH failures AS (
    SELECT db_name, table_name,
        CASE WHEN status_code = 2 THEN 'retry_bootstrap'
             WHEN lower(table_provider) = 'delta' AND contains(reason, 'createAtomicIfAbsent')
                 THEN 'plain_copy'
             WHEN reason = 'unknown provider' THEN 'unsupported' ELSE 'inspect' END AS remedy,
        count(*) AS failure_count, max(logged_at) AS last_failed_at
    FROM tracking_log WHERE status_code IN (-1, 2) GROUP BY ALL
)
SELECT *, EXISTS (
    FROM tracking_log l
    WHERE l.db_name IS NOT DISTINCT FROM f.db_name
        AND l.table_name IS NOT DISTINCT FROM f.table_name
        AND logged_at > last_failed_at
        AND (status_code = 3 OR (remedy <> 'retry_bootstrap' AND status_code IN (1, 2)))
) AS recovered
FROM failures f
"""

STUCK_TABLES = f"""
WITH {_ATTEMPTS_CTE},
streaks AS (
    FROM steps QUALIFY bool_and(status_code IN (-1, 2))
        OVER (PARTITION BY db_name, table_name ORDER BY logged_at DESC, status_code DESC)
)
SELECT db_name, table_name, count(*) AS failed_steps, min(logged_at) AS failing_since,
    max(logged_at) AS last_failed_at,
    last(status_code ORDER BY logged_at, status_code) AS last_status_code
FROM streaks GROUP BY ALL HAVING count(*) >= 3
"""

UNMATCHED_OUTCOMES = """
WITH unmatched AS (
    SELECT db_name, table_name, count(*) AS outcome_count,
        count(*) FILTER (status_code = 3) AS success_count, max(logged_at) AS last_logged_at
    FROM bootstrap_outcomes ANTI JOIN tracking_log USING (db_name, table_name) GROUP BY ALL
)
SELECT *, EXISTS (
    FROM tracking_log l
    WHERE lower(l.db_name) = lower(u.db_name) AND lower(l.table_name) = lower(u.table_name)
) AS case_only
FROM unmatched u
"""

FREQUENT_FAILURE_MESSAGES = """
SELECT regexp_replace(
        regexp_replace(split_part(reason, chr(10), 1), '[^ ]*[/`][^ ]*', '<name>', 'g'),
        '[0-9]+', '#', 'g'
    ) AS signature,
    count(*) AS failure_estimate
FROM (FROM tracking_log UNION ALL BY NAME FROM bootstrap_outcomes)
WHERE status_code IN (-1, 2) AND reason NOT IN ('', 'None')
GROUP BY signature
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""

FOLDER_SIZES = """
WITH folders AS (
    SELECT array_to_string(names[:depth], '/') AS folder_path, depth = len(names) - 1 AS is_direct,
        size_bytes, modified_at
    FROM (
        SELECT *, unnest(range(1, len(names))) AS depth
        FROM (SELECT *, string_split(file_path, '/') AS names FROM warehouse_listing)
    )
)
SELECT folder_path, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (is_direct) AS direct_files, max(modified_at) AS last_modified_at
FROM folders WHERE regexp_matches(folder_path, '[^:/]$') GROUP BY ALL
"""

TABLE_STORAGE_SIZES = f"""
WITH {DETAILS_CTE}, {OWNED_FILES_CTE}
SELECT db_name, table_name, count(*) FILTER (NOT is_overhead) AS data_files,
    coalesce(sum(size_bytes) FILTER (NOT is_overhead), 0)::BIGINT AS data_bytes,
    count(*) FILTER (NOT is_overhead AND size_bytes < 1048576) AS small_files,
    coalesce(sum(size_bytes) FILTER (is_overhead), 0)::BIGINT AS overhead_bytes,
    max(modified_at) FILTER (NOT is_overhead) AS last_modified_at
FROM details LEFT JOIN owned USING (location) WHERE location IS NOT NULL GROUP BY ALL
"""

ORPHAN_FOLDERS = f"""
WITH {DETAILS_CTE}
SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder_path, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
FROM warehouse_listing ANTI JOIN details ON starts_with(file_path, location || '/')
GROUP BY ALL
"""
