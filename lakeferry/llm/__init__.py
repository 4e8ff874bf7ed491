"""Prepare a text corpus for training language models: filter, deduplicate, score and pack it.

Document operators read only the ``doc_id`` and ``text`` columns, so extra input columns never cause
name collisions. Null text is treated as empty, rows with a null ``doc_id`` are dropped because no
result could reference them, and empty input produces empty output. Text is never truncated,
regardless of length. Spark strings can contain invalid UTF-8 bytes, which are common in crawled
text; these are decoded as the replacement character U+FFFD.
"""

from pyspark import cloudpickle

import lakeferry

# Pickle task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(lakeferry)
