"""Find the tables in a live catalog whose locations overlap a write target."""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

from lakeferry.functions.paths import normalize_folder
from lakeferry.jobs.pool import format_error, map_in_batches
from lakeferry.sources import hadoop
from lakeferry.sources.catalog import Catalog

logger = logging.getLogger(__name__)

TableName = tuple[str, str]


class TableLocationIndex:
    """Sorted index of all table locations, both as stored in the catalog and with mounts resolved.

    The index lives on the driver because only the driver can query the catalog and resolve paths.
    It holds at most two paths per table.
    """

    def __init__(self, catalog: Catalog, concurrency: int):
        self._catalog = catalog
        batches = map_in_batches(
            catalog.spark, self._folders_of, catalog.table_names(), concurrency
        )
        self._entries = sorted(chain.from_iterable(chain.from_iterable(batches)))

    def _comparable(self, folder: str) -> str:
        return normalize_folder(hadoop.qualify_path(self._catalog.spark, folder))

    def _folders_of(self, table_key: TableName) -> set[tuple[str, TableName]]:
        try:
            location = self._catalog.describe(*table_key).detail("Location")
            path_variants = (
                [location, self._catalog.mounts.resolve(location)] if location else []
            )
            return {(self._comparable(folder), table_key) for folder in path_variants}
        except Exception as error:
            logger.warning(
                "can't tell where %s.%s lies: %s", *table_key, format_error(error)
            )
            return set()

    def overlapping(self, folder: str) -> Iterator[TableName]:
        """Yield the tables whose location equals, contains or is nested in ``folder``."""
        *ancestors, prefix = accumulate(
            f"{part}/" for part in self._comparable(folder).split("/")[:-1]
        )
        # Prefix range scan: all paths that begin with "x/" sort before "x0".
        for low, high in [
            (prefix, prefix[:-1] + "0"),
            *((path, path + "\0") for path in ancestors),
        ]:
            start, stop = (
                bisect_left(self._entries, (bound,)) for bound in (low, high)
            )
            yield from (self._entries[index][1] for index in range(start, stop))
