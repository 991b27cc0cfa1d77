"""Add columns computed batch by batch in Arrow to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Rows worked on at once; bounds the memory of a task's intermediate lists.
_SLICE = 1000
_held: dict[object, object] = {}


def held(key: object, make: Callable[[], object]) -> object:
    """The object of ``key``, made once per worker process and kept between its tasks.

    A worker keeps one such object only: operators that run one after another don't add up in memory.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def quoted(name: str) -> str:
    """A column name as Spark SQL takes it, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(df: DataFrame, compute: Callable[..., dict[str, object]], inputs: list[str], schema: str) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` makes from lists of the ``inputs``.

    ``compute`` gets one Python list per input column and returns a list or Arrow array per new
    column. Columns of ``df`` with the name of a new one are replaced; the others pass through.
    """
    fields = StructType.fromDDL(schema)

    def made_from(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        for at in range(0, max(1, len(columns[0])), _SLICE):
            made = compute(*(c.slice(at, _SLICE).to_pylist() for c in columns))
            yield pa.StructArray.from_arrays([_as_array(made[f.name], f.dataType.simpleString()) for f in fields],
                                             names=[f.name for f in fields])
        pa.default_memory_pool().release_unused()  # else an idle worker holds on to the batch's memory

    def single(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield from made_from((column,))

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield from made_from(columns)

    new = {f.name.lower() for f in fields}
    kept = [F.col(quoted(c)) for c in df.columns if c.lower() not in new]
    made = F.arrow_udf(single if len(inputs) == 1 else several, fields)(*(F.col(quoted(c)) for c in inputs))
    # A column name that no input can have by accident; it is gone after the next select.
    held = "_made_by_add_columns"
    return (df.select(*kept, made.alias(held))
            .select(*kept, *(F.col(held)[f.name].alias(f.name) for f in fields)))


_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
          "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
          "binary": pa.binary()}


def _as_array(values: object, kind: str) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    return pa.array(values, type=_arrow_type(kind))


def _arrow_type(kind: str) -> pa.DataType:
    if kind in _ARROW:
        return _ARROW[kind]
    if kind.startswith("array<struct<"):
        inner = [x.split(":") for x in kind.removeprefix("array<struct<").removesuffix(">>").split(",")]
        return pa.list_(pa.struct([(name, _ARROW[t]) for name, t in inner]))
    raise ValueError(f"no Arrow type for {kind}")
