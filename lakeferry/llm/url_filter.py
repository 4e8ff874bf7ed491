"""Evaluate web captures against the blocklists and allowlists in effect at fetch time.

Timestamped list entries are converted to validity intervals. Every host suffix and path prefix of
a capture's URL is looked up by equi-join, which avoids testing patterns against URLs, and the
intervals containing its fetch time are kept. All steps use built-in expressions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.documents import let
from lakeferry.operators.skew import skew_safe_join, with_running_aggregates
from lakeferry.scratch import materialize

# For entries with the same pattern and timestamp, the action listed last here takes precedence.
ACTIONS = ("block", "allow", "remove")
# An optional scheme and user, the host, an optional port, and the path.
URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/:?#\s]*)[^/?#]*([^?#\s]*)"
IP_ADDRESS = r"^(\[.*|[0-9.]+)$"


def _split_url_component(url: Column, group: int, separator: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(F.lower(url), URL_PATTERN, group), separator), ""
    )


def _host_labels(url: Column) -> Column:
    """Split the host into labels. An IP address is a single label, as it has no parent domains."""

    def collapse_ip_address(labels: Column) -> Column:
        host = F.array_join(labels, ".")
        return F.when(host.rlike(IP_ADDRESS), F.array(host)).otherwise(labels)

    return let(_split_url_component(url, 1, r"\."), collapse_ip_address)


def _folders(url: Column) -> Column:
    return _split_url_component(url, 2, "/")


def _build_pattern(labels: Column, path_segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), path_segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the lists' change history into a validity interval for each entry.

    ``entries`` has ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``), ``listed_at`` and
    ``expires_at``. A pattern is a domain, which includes its subdomains, with an optional path.
    An entry is valid over ``[valid_from, valid_to)``, where ``valid_to`` is the earlier of its
    expiry and the list's next entry for the pattern, or null if neither exists. Entries are
    deduplicated, keeping the latest expiry. Those missing a host, a known action or a date are
    ignored, and a null list name is treated as an empty string.
    """
    labels = _host_labels(F.col("pattern"))
    path_segments = _folders(F.col("pattern"))
    valid_entries = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _build_pattern(labels, path_segments).alias("pattern"),
        F.size(labels).alias("n_labels"),
        F.size(path_segments).alias("n_folders"),
        F.col("listed_at").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.lower("action")).alias("rank"),
            F.isnull("expires_at").alias("lasts"),
            "expires_at",
            F.lower("action").alias("action"),
        ).alias("entry"),
    ).filter(
        (F.col("n_labels") > 0) & (F.col("entry.rank") > 0) & F.isnotnull("valid_from")
    )
    key_cols = ["list_name", "pattern", "n_labels", "n_folders", "valid_from"]
    changes = valid_entries.groupBy(*key_cols).agg(F.max("entry").alias("entry"))
    changes = changes.withColumn("next_change", F.col("valid_from"))
    changes = with_running_aggregates(
        changes, key_cols[:2], ["valid_from"], {"next_change": F.min}, backwards=True
    )
    valid_to = F.least("entry.expires_at", "next_change").alias("valid_to")
    return changes.select(*key_cols, valid_to, "entry.action").filter(
        (F.col("action") != "remove") & _is_unexpired_at(F.col("valid_from"))
    )


def _is_unexpired_at(timestamp: Column) -> Column:
    return F.isnull("valid_to") | (timestamp < F.col("valid_to"))


def _explode_lookup_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per capture and candidate ``pattern``, up to the lists' maximum depth."""
    max_depths = intervals.agg(F.max("n_labels"), F.max("n_folders")).first()
    labels = F.col("labels")
    path_segments = F.col("folders")
    n_labels = F.col("n_labels")

    def explode_depths(parts: Column, max_depth: int | None) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.least(F.array_size(parts), F.lit(max_depth or 0)))
        )

    return (
        captures.withColumns(
            {"labels": _host_labels(F.col("url")), "folders": _folders(F.col("url"))}
        )
        .withColumn("n_labels", explode_depths(labels, max_depths[0]))
        .filter(n_labels > 0)
        .withColumn("n_folders", explode_depths(path_segments, max_depths[1]))
        .select(
            *captures.columns,
            _build_pattern(
                F.slice(labels, -n_labels, n_labels),
                F.slice(path_segments, 1, "n_folders"),
            ),
        )
        .toDF(*captures.columns, "pattern")
    )


def filter_captures(
    captures: DataFrame, entries: DataFrame, period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the decision at fetch time for each capture (``page_id``, ``url``, ``fetched_at``).

    ``n_entries`` counts the matching entries that were active. The one with the longest host, then
    the longest path, takes precedence; ties prefer block over allow, then the newer entry.
    Its ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` are returned with
    ``blocked``. Matching ignores case, scheme, user, port, query and fragment. A capture with a
    null URL or time matches nothing, duplicates get the same decision, and other columns are ignored.

    Intervals are first assigned to the time buckets of length ``period`` in which their pattern is
    looked up. This avoids joining a hot host's captures to its entire history and spreads them
    over many join keys. ``period`` does not affect the result.
    """
    if period <= timedelta(0):
        raise ValueError("period must be positive")

    def time_bucket(time_col: str) -> Column:
        return F.floor(
            F.unix_seconds(F.col(time_col).cast("timestamp")) / period.total_seconds()
        )

    intervals = materialize(build_validity_intervals(entries))
    capture_key = ["url", "fetched_at"]
    lookups = _explode_lookup_patterns(
        captures.select(capture_key).dropna().distinct(), intervals
    )
    lookups = materialize(lookups.withColumn("period", time_bucket("fetched_at")))
    lookup_keys = lookups.select("pattern", "period").distinct()
    last_bucket = F.coalesce(time_bucket("valid_to"), "period")
    bucketed_intervals = intervals.join(lookup_keys, "pattern").filter(
        F.col("period").between(time_bucket("valid_from"), last_bucket)
    )
    matches = skew_safe_join(
        lookups, bucketed_intervals, ["pattern", "period"], "inner"
    ).filter(
        (F.col("valid_from") <= F.col("fetched_at"))
        & _is_unexpired_at(F.col("fetched_at"))
    )
    precedence = F.struct(
        "n_labels",
        "n_folders",
        "action",
        "valid_from",
        "list_name",
        "pattern",
        "valid_to",
    )
    decisions = matches.groupBy(capture_key).agg(
        F.count("*").alias("n"), F.max(precedence).alias("best")
    )
    return skew_safe_join(
        captures.select("page_id", *capture_key), decisions, capture_key
    ).select(
        "page_id",
        *capture_key,
        F.col("best.action").eqNullSafe("block").alias("blocked"),
        F.coalesce("n", F.lit(0)).alias("n_entries"),
        *(
            f"best.{name}"
            for name in ("list_name", "pattern", "action", "valid_from", "valid_to")
        ),
    )
