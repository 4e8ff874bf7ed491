"""Schemas of the tables that describe a workspace and record its migration."""

TRACKING_LOG = (
    "db_name string, table_name string, ddl string, cloned_table_name_at_source string, "
    "table_type_at_source string, target_location string, table_provider string, "
    "status string, status_code int, reason string, logged_at timestamp_ntz"
)
# Flags records carried over from an earlier log generation. The column is stored in the log's
# files but is not part of its schema.
IS_CARRIED = "is_carried"
BOOTSTRAP_OUTCOMES = (
    "db_name string, table_name string, status string, status_code int, reason string, "
    "logged_at timestamp_ntz"
)
MANIFEST = "full_name string, new_location string"
MANIFEST_ENTRIES = f"entry_id bigint, {MANIFEST}"
CATALOG_DDLS = "db_name string, table_name string, ddl string"
DESCRIBE_ROWS = (
    "db_name string, table_name string, line_no bigint, col_name string, data_type string, "
    "col_comment string"
)
WAREHOUSE_LISTING = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
FILE_ROWS = (
    "file_path string, is_folder boolean, modified_at timestamp_ntz, body binary"
)
DDL_DUMPS = "file_path string, body binary"

SCHEMAS_BY_TABLE = {
    "tracking_log": TRACKING_LOG,
    "bootstrap_outcomes": BOOTSTRAP_OUTCOMES,
    "manifest_entries": MANIFEST_ENTRIES,
    "catalog_ddls": CATALOG_DDLS,
    "describe_rows": DESCRIBE_ROWS,
    "warehouse_listing": WAREHOUSE_LISTING,
    "source_files": FILE_ROWS,
    "staged_files": FILE_ROWS,
    "ddl_dumps": DDL_DUMPS,
}


def column_names(schema: str, data_type: str | None = None) -> list[str]:
    """Return the column names of a flat DDL schema, optionally filtered by ``data_type``."""
    fields = (field.split() for field in schema.split(","))
    return [name for name, field_type in fields if data_type in (None, field_type)]
