"""Reports on migration failures: affected tables, causes and remedies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import providers, status
from lakeferry.functions.names import TABLE_KEY, lowercase_table_key
from lakeferry.operators.history import RECORD_ORDER, join_log_summary
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize

REMEDIES = ("retry_bootstrap", "plain_copy", "unsupported", "inspect")

# Matches Java stack frames, "... N more" lines, and Python frames with their source lines.
STACK_FRAME_PATTERN = (
    r"(?:\r?\n[ \t]++(?:at [^\s(]++(?! )[^\n]*+|\.\.\. [0-9]++ [^\n]*+"
    r'|File "[^\n]*+(?:\n {4}[^\n]*+)*+))++'
)


def classify_remedy() -> Column:
    """Return the remedy for a failure record, or null for any other record."""
    is_delta = F.lower("table_provider") == providers.DELTA
    copy_remedy = (
        F.when(
            is_delta & F.col("reason").contains(status.CLONE_ERROR_MARKER), "plain_copy"
        )
        .when(F.col("reason") == status.UNKNOWN_PROVIDER, "unsupported")
        .otherwise("inspect")
    )
    return F.when(
        status.has_status_code(status.BOOTSTRAP_FAILED), "retry_bootstrap"
    ).when(status.has_status_code(status.UNMIGRATED), copy_remedy)


def classify_failures(log: DataFrame) -> DataFrame:
    """Summarize failures by table and remedy, flagging whether the table has since recovered."""

    def summarize_remedy(remedy: str) -> Column:
        failed_at = F.when(F.col("remedy") == remedy, F.col("logged_at"))
        success_codes = (
            (status.BOOTSTRAPPED,)
            if remedy == "retry_bootstrap"
            else status.COPIED_CODES
        )
        return F.struct(
            F.lit(remedy).alias("remedy"),
            F.count(failed_at).alias("failure_count"),
            F.max(failed_at).alias("last_failed_at"),
            (status.last_time_of(*success_codes) > F.max(failed_at))
            .eqNullSafe(True)
            .alias("recovered"),
        )

    return (
        log.withColumn("remedy", classify_remedy())
        .groupBy(TABLE_KEY)
        .agg(F.array(*map(summarize_remedy, REMEDIES)).alias("summaries"))
        .select(*TABLE_KEY, F.inline("summaries"))
        .filter(F.col("failure_count") > 0)
    )


def stuck_tables(log: DataFrame, min_steps: int = 3) -> DataFrame:
    """Return tables whose last ``min_steps`` or more distinct attempts all failed."""
    step = F.struct(*RECORD_ORDER)
    is_failure = status.has_status_code(*status.FAILED_CODES)
    last_non_failures = (
        log.filter(~is_failure).groupBy(TABLE_KEY).agg(F.max(step).alias("last_break"))
    )
    failures = log.filter(is_failure).select(*TABLE_KEY, *RECORD_ORDER).distinct()
    return (
        skew_safe_join(failures, last_non_failures, TABLE_KEY, nulls_match=True)
        .filter(F.isnull("last_break") | (step > F.col("last_break")))
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("failed_steps"),
            F.min("logged_at").alias("failing_since"),
            F.max("logged_at").alias("last_failed_at"),
            F.max(step).status_code.alias("last_status_code"),
        )
        .filter(F.col("failed_steps") >= min_steps)
    )


def find_unmatched_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize bootstrap outcomes with no exact key match in the log, which a merge would drop."""
    logged_tables = log.select(TABLE_KEY).dropna().distinct()
    unmatched = (
        outcomes.groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("outcome_count"),
            F.count_if(status.has_status_code(status.BOOTSTRAPPED)).alias(
                "success_count"
            ),
            F.max("logged_at").alias("last_logged_at"),
        )
        .join(logged_tables, TABLE_KEY, "left_anti")
    )
    lowercase_keys = logged_tables.select(
        *lowercase_table_key(), F.lit(True).alias("case_only")
    ).distinct()
    return join_log_summary(unmatched, lowercase_keys, "left").fillna(
        False, ["case_only"]
    )


def _get_failures_with_reason(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    columns = ["status_code", "reason", "logged_at"]
    has_reason = ~F.col("reason").isin("", status.NULL_PLACEHOLDER)
    records = log.select(columns).union(outcomes.select(columns))
    return records.filter(status.has_status_code(*status.FAILED_CODES) & has_reason)


def frequent_failure_messages(
    log: DataFrame, outcomes: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return error signatures that account for at least ``min_percent`` of failures with a reason.

    A signature is the first line of an error with names and numbers masked. Masking keeps the
    cardinality low enough for exact counts, using partial aggregation before the shuffle.
    """
    first_line = F.substring_index("reason", "\n", 1)
    without_names = F.regexp_replace(
        first_line, "(?<![^ ])[^ /`]*+[/`][^ ]*+", "<name>"
    )
    signature = F.regexp_replace(without_names, "[0-9]+", "#").alias("signature")
    counts = (
        _get_failures_with_reason(log, outcomes)
        .groupBy(signature)
        .agg(F.count("*").alias("failure_estimate"))
    )
    total = counts.select(F.sum("failure_estimate")).scalar()
    return counts.filter(F.col("failure_estimate") * 100 >= total * min_percent)


def cluster_failure_causes(
    log: DataFrame, outcomes: DataFrame, min_share: float = 0.25
) -> DataFrame:
    """Cluster errors into causes by mining log templates, without error-specific rules.

    Messages are stripped of stack frames, grouped by first token and token count, and compared
    position by position. A token is part of the template if it appears at its position in all of
    the group's failures, or in at least ``min_share`` of them with a minimum of three. Other
    tokens, and those with digits or path characters, are treated as parameters and masked as ``*``.
    """
    without_frames = F.regexp_replace("reason", STACK_FRAME_PATTERN, "")
    message = F.btrim(without_frames, F.lit(" \t\r\n"))
    masked = F.regexp_replace(
        F.lower("message"), r"(?<!\S)[^\s0-9/`]*+[0-9/`]\S*+", "*"
    )
    messages = materialize(
        _get_failures_with_reason(log, outcomes)
        .groupBy(message.alias("message"))
        .agg(
            F.count("*").alias("failures"),
            F.min("logged_at").alias("first_seen_at"),
            F.max("logged_at").alias("last_seen_at"),
        )
        .withColumn("words", F.split(masked, r"\s+"))
        .withColumn("shape", F.xxhash64(F.get("words", 0), F.size("words")))
    )
    shape_totals = messages.groupBy("shape").agg(F.sum("failures").alias("total"))
    token_support = (
        messages.select(
            "shape", "failures", F.posexplode("words").alias("place", "word")
        )
        .groupBy("shape", "place", "word")
        .agg(F.sum("failures").alias("support"))
    )
    min_support = F.least("total", F.greatest(F.col("total") * min_share, F.lit(3)))
    # At most 1 / min_share tokens qualify per position, which bounds the collected list.
    template_tokens = (
        skew_safe_join(token_support, shape_totals, ["shape"], "inner")
        .filter(F.col("support") >= min_support)
        .groupBy("shape")
        .agg(F.collect_list(F.xxhash64("place", "word")).alias("fixed"))
    )

    def mask_parameter(token: Column, position: Column) -> Column:
        return F.when(
            F.array_contains("fixed", F.xxhash64(position, token)), token
        ).otherwise("*")

    template = F.array_join(F.transform("words", mask_parameter), " ")
    most_frequent = F.min(
        F.struct(-F.col("failures"), F.length("message"), "message")
    ).message
    return (
        skew_safe_join(messages, template_tokens, ["shape"])
        .groupBy(template.alias("cause"))
        .agg(
            F.sum("failures").alias("failure_count"),
            F.count("*").alias("message_count"),
            most_frequent.alias("typical_message"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
