"""Row-level hashing for detecting mismatches between a table and its copy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakeferry.functions.names import sql_name


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Return the expressions to hash for ``value``.

    Spark's hash ignores nulls and array boundaries, so ``[null, "a"]`` would collide with
    ``["a"]``. Each value is therefore paired with a null flag or its length.
    """
    if isinstance(data_type, StructType):
        field_inputs = (
            _hash_inputs(value[field.name], field.dataType) for field in data_type
        )
        return [value.isNull(), *(expr for exprs in field_inputs for expr in exprs)]
    if isinstance(data_type, ArrayType):
        item_hashes = F.transform(
            value, lambda item: F.xxhash64(*_hash_inputs(item, data_type.elementType))
        )
        return [F.coalesce(F.size(value), F.lit(-1)), item_hashes]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        length, entry_hashes = _hash_inputs(F.map_entries(value), ArrayType(entry_type))
        return [length, F.sort_array(entry_hashes)]
    return [
        value.isNull(),
        F.to_json(value) if isinstance(data_type, VariantType) else value,
    ]


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns in ``schema``, ignoring map entry order."""
    column_inputs = (
        _hash_inputs(F.col(sql_name(field.name)), field.dataType) for field in schema
    )
    return F.xxhash64(F.lit(seed), *(expr for exprs in column_inputs for expr in exprs))
