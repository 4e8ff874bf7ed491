"""Predict first-copy failures so high-risk tables can be reviewed before they are migrated."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import status
from lakeferry.functions.names import TABLE_KEY, lowercase_table_key
from lakeferry.functions.paths import storage_area
from lakeferry.functions.times import timestamp_literal
from lakeferry.operators.descriptions import parse_detailed_tables, with_location
from lakeferry.operators.history import (
    RECORD_ORDER,
    deduplicate_by_table,
    join_log_summary,
)
from lakeferry.operators.locations import (
    aggregate_files_by_folder,
    with_innermost_location,
)
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize

FEATURE_COLUMNS = [
    "route",
    "table_type",
    "storage_area",
    "is_partitioned",
    "log_files",
    "log_bytes",
]
NUM_HASHED_FEATURES = 1024
REGULARIZATION = 0.005
# Floating-point sums across partitions vary between runs; round scores well above that noise.
SCORE_DIGITS = 4


def build_table_features(describe_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Build format, storage area and size features for every table that has a provider."""
    tables = with_location(parse_detailed_tables(describe_rows))
    folders = aggregate_files_by_folder(listing).drop("last_modified_at")
    size_features = (
        with_innermost_location(folders, tables)
        .groupBy("location")
        .agg(
            F.log1p(F.sum("file_count")).alias("log_files"),
            F.log1p(F.sum("total_bytes")).alias("log_bytes"),
        )
    )
    return (
        skew_safe_join(
            tables.filter(F.col("provider").isNotNull()), size_features, ["location"]
        )
        .withColumn("storage_area", storage_area(F.col("location")))
        .select(*TABLE_KEY, *FEATURE_COLUMNS)
        .fillna(0.0, ["log_files", "log_bytes"])
    )


def get_first_attempts(log: DataFrame) -> DataFrame:
    """Return the time and status of each table's first copy attempt; ties resolve to failure."""
    attempts = log.filter(status.has_status_code(status.UNMIGRATED, status.MIGRATED))
    return deduplicate_by_table(
        attempts.select(*lowercase_table_key(), *RECORD_ORDER),
        RECORD_ORDER,
        earliest=True,
    )


def predict_failure_risks(
    log: DataFrame, describe_rows: DataFrame, listing: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict ``failure_risk`` for every table with no copy attempt before ``cutoff``.

    Fits a logistic regression on first attempts before the cutoff; later records are ignored. If
    the labels have fewer than two classes, every table gets the Laplace-smoothed failure rate.
    """
    attempts = get_first_attempts(
        log.filter(F.col("logged_at") < timestamp_literal(cutoff))
    )
    label = status.has_status_code(status.UNMIGRATED).cast("double")
    tables = materialize(
        join_log_summary(
            build_table_features(describe_rows, listing), attempts, "left"
        ).withColumn("label", label)
    )
    is_labeled = F.col("label").isNotNull()
    labeled_count, failure_count = tables.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    if failure_count in (0, labeled_count):
        smoothed_rate = F.lit((failure_count + 1) / (labeled_count + 2))
        return tables.filter(~is_labeled).select(
            *TABLE_KEY, smoothed_rate.alias("failure_risk")
        )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    features = hasher.transform(tables)
    model = LogisticRegression(regParam=REGULARIZATION).fit(features.filter(is_labeled))
    risk = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return model.transform(features.filter(~is_labeled)).select(
        *TABLE_KEY, risk.alias("failure_risk")
    )
