"""Delimited text lines to typed tables, without a CSV parser.

Fields are split on a literal separator with no quoting or escaping, inner
empty fields are kept and trailing empty ones dropped. Empty text stays ''
(the CSV reader would make it NULL and strip quotes), which filters on
placeholder names depend on. Lines that do not fit go to a rejects frame
with the reason.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.text import INTEGER_PATTERN, field, split_keep_inner, strict_int, strict_long

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _typed(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one field under the strict rules of ``dtype``."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, T.IntegerType):
        v = strict_int(text)
    elif isinstance(dtype, T.LongType):
        v = strict_long(text)
    elif isinstance(dtype, T.DoubleType):
        v = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    else:
        raise TypeError(f"unsupported field type {dtype.simpleString()}")
    return v, v.isNotNull()


def delimited_with_schema(lines: DataFrame, sep: str, schema: T.StructType,
                          line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``lines[line_col]`` on ``sep`` into ``schema``'s columns.

    A line needs at least as many fields as the schema has; extra fields
    are ignored. Returns (records, rejects ``[reason, line]``), reasons being
    ``fields`` or ``type:<column>`` for the first field that fails its type.
    """
    parts = split_keep_inner(F.col(line_col), sep)
    values, reason = {}, F.when(F.size(parts) < len(schema.fields), F.lit("fields"))
    for i, f in enumerate(schema.fields):
        value, ok = _typed(field(parts, i), f.dataType)
        values[f.name] = value
        reason = reason.when(~ok, F.lit(f"type:{f.name}"))
    parsed = lines.select(F.col(line_col).alias("_line"), reason.alias("_reason"),
                          *[v.alias(k) for k, v in values.items()])
    records = parsed.where(F.col("_reason").isNull()).select(*values.keys())
    rejects = parsed.where(F.col("_reason").isNotNull()).select(
        F.col("_reason").alias("reason"), F.col("_line").alias("line"))
    return records, rejects


_PY_TO_SPARK = {int: T.IntegerType(), str: T.StringType(), float: T.DoubleType()}


def record_schema(record_type: type) -> T.StructType:
    """A StructType from a dataclass whose fields are int, str or float."""
    hints = typing.get_type_hints(record_type)
    return T.StructType([T.StructField(f.name, _PY_TO_SPARK[hints[f.name]])
                         for f in dataclasses.fields(record_type)])


def delimited_to_records(lines: DataFrame, sep: str, record_type: type,
                         line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Like :func:`delimited_with_schema`, typed by a record class."""
    return delimited_with_schema(lines, sep, record_schema(record_type), line_col)


__all__ = ["INTEGER_PATTERN", "delimited_with_schema", "delimited_to_records", "record_schema"]
