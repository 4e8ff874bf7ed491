"""Table migration statuses recorded in the tracking log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracking log status codes and their names.
UNMIGRATED = -1
SKIPPED = 0
MIGRATED = 1
BOOTSTRAP_FAILED = 2
BOOTSTRAPPED = 3
NAMES = {
    UNMIGRATED: "unmigrated",
    SKIPPED: "skipped",
    MIGRATED: "migrated",
    BOOTSTRAP_FAILED: "bootstrap_failed",
    BOOTSTRAPPED: "bootstrapped_on_dest",
}
FAILED_CODES = (UNMIGRATED, BOOTSTRAP_FAILED)
COPIED_CODES = (MIGRATED, BOOTSTRAP_FAILED, BOOTSTRAPPED)

# Fixed strings in the log: two status reasons, the error marker for a log store that can't commit
# a clone, and the null placeholder used by legacy writers.
SUCCESS = "success"
UNKNOWN_PROVIDER = "unknown provider"
CLONE_ERROR_MARKER = "createAtomicIfAbsent"
NULL_PLACEHOLDER = "None"


def status_name(code: Column) -> Column:
    """Return the name of a status code, or ``unknown`` if it is unrecognized."""
    names = [F.when(code == known_code, name) for known_code, name in NAMES.items()]
    return F.coalesce(*names, F.lit("unknown"))


def has_status_code(*codes: int) -> Column:
    """Return whether the row's ``status_code`` is in ``codes``."""
    return F.col("status_code").isin(*codes)


def last_time_of(*codes: int) -> Column:
    """Return an aggregate for the latest ``logged_at`` among rows with a status in ``codes``."""
    return F.max(F.when(has_status_code(*codes), F.col("logged_at")))
