"""Map a table's catalog provider to the route used to copy it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELTA = "delta"
PARQUET = "parquet"
CSV = "csv"
UNKNOWN = "unknown"

# Copy routes by lowercase provider name. Vendors ship the CSV source under their own package.
ROUTES = {
    "delta": DELTA,
    "parquet": PARQUET,
    "org.apache.spark.sql.parquet": PARQUET,
    "csv": CSV,
}
CSV_PACKAGE_SUFFIX = ".spark.csv"


def route(provider: Column) -> Column:
    """Map a provider to ``delta``, ``parquet`` or ``csv``; ``unknown`` if unrecognized or null."""
    name = F.lower(provider)
    case_expr = F.when(name.endswith(CSV_PACKAGE_SUFFIX), CSV)
    for known_provider, copy_route in ROUTES.items():
        case_expr = case_expr.when(name == known_provider, copy_route)
    return case_expr.otherwise(UNKNOWN)


def route_of(provider: str | None) -> str:
    """Return the copy route for a single provider name, using the same rules as :func:`route`."""
    name = (provider or "").lower()
    return CSV if name.endswith(CSV_PACKAGE_SUFFIX) else ROUTES.get(name, UNKNOWN)
