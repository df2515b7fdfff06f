"""Size-checked broadcast for small dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table broadcast to every executor: a few tens of MB in memory.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes of a row, and of a variable-width value, besides what they hold.
ROW_BYTES = 16
HEADER_BYTES = 8


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in memory; nested values are followed into their parts."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + HEADER_BYTES
    elif isinstance(kind, T.StructType):
        size = sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(HEADER_BYTES))
    elif isinstance(kind, T.MapType):
        size = value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + value_bytes(F.map_values(value), T.ArrayType(kind.valueType))
    elif isinstance(kind, T.ArrayType):
        parts = F.transform(value, lambda x: value_bytes(x, kind.elementType).cast("long"))
        size = F.aggregate(parts, F.lit(HEADER_BYTES).cast("long"), lambda a, b: a + b) if is_variable(kind.elementType) else F.size(value) * 8 + HEADER_BYTES
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(HEADER_BYTES)).cast("long")


def is_variable(kind: T.DataType) -> bool:
    return isinstance(kind, (T.StringType, T.BinaryType, T.StructType, T.MapType, T.ArrayType))


def table_bytes(df: DataFrame) -> Column:
    """An aggregate of ``df``: the bytes of all its rows in memory."""
    width = ROW_BYTES + 8 * sum(not is_variable(f.dataType) for f in df.schema)
    held = [F.coalesce(F.sum(value_bytes(F.col(f"`{f.name}`"), f.dataType)), F.lit(0)) for f in df.schema if is_variable(f.dataType)]
    return sum(held, F.count(F.lit(1)) * width)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """``(df marked for broadcast, True)`` when its estimated size is at most ``max_bytes``.

    The check sums what the rows hold, long texts and arrays included; each task sends
    one number. A larger table comes back unchanged with ``False``, for a shuffle join.
    """
    if df.agg(table_bytes(df)).first()[0] <= max_bytes:
        return F.broadcast(df), True
    return df, False


def broadcast_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it passes the size check, else unchanged."""
    return broadcast_if_small(df, max_bytes)[0]
