"""A caller's own function or accumulator over time windows, where no built-in aggregate says it.

Both see rows as Arrow batches and run in the tasks that hold them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BOUNDS = ["window_start", "window_end"]
#: Accumulators that a task holds before it sends them on.
HELD = 10_000


def _windowed(rows: DataFrame, time: Column, size: str) -> DataFrame:
    return rows.withColumn("__w", F.window(time, size)).select(
        *rows.columns, F.col("__w.start").alias(BOUNDS[0]), F.col("__w.end").alias(BOUNDS[1]))


def _result(rows: DataFrame, group: list[str], schema: str) -> T.StructType:
    return T.StructType([*[rows.schema[c] for c in group], *T.StructType.fromDDL(schema)])


def _named(key: tuple[pa.Scalar, ...], group: list[str], found: pa.RecordBatch, kinds: pa.Schema) -> pa.RecordBatch:
    """A result with its key and window in front, in the declared types."""
    columns = [found[field.name].cast(field.type) for field in kinds]
    return pa.RecordBatch.from_arrays([*[pa.repeat(value, found.num_rows) for value in key], *columns], names=[*group, *kinds.names])


def process_windows(rows: DataFrame, keys: list[str], time: Column, size: str, order: list[str],
                    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to all rows of each key and window of the timestamp ``time``.

    It gets a window's rows as Arrow batches sorted by ``order`` and yields
    batches with the columns of ``schema``, so a window may be larger than
    memory.  A window is the unit of work: use :func:`accumulate_windows` where
    partial results can be merged.

    Returns ``keys, window_start, window_end`` and the function's columns.  Null
    keys are a key; rows without a time are in no window.
    """
    group = [*keys, *BOUNDS]
    timed = _windowed(rows, time, size).where(F.col(BOUNDS[0]).isNotNull())
    # Grouping keeps this partitioning and order, which start with its own columns.
    ordered = timed.repartition(*group).sortWithinPartitions(*group, *order)

    kinds = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(batches):
            yield _named(key, group, found, kinds)

    return ordered.groupBy(*group).applyInArrow(run, _result(timed, group, schema))


class Accumulator(Protocol):
    """What a caller defines to fold rows in any order and in any division among tasks.  States must pickle."""

    def create(self) -> Any:
        """State of no rows."""

    def add(self, state: Any, rows: pa.RecordBatch) -> Any:
        """State with ``rows`` added."""

    def merge(self, one: Any, other: Any) -> Any:
        """State of the rows of both."""

    def result(self, state: Any) -> dict:
        """Output columns."""


def accumulate_windows(rows: DataFrame, keys: list[str], time: Column, size: str, accumulator: Accumulator, schema: str) -> DataFrame:
    """Fold the rows of each key and window of the timestamp ``time`` with the caller's ``accumulator``.

    Rows are added where they are read; only states are shuffled, then merged,
    so a key with most of the rows costs one state for each task.

    Returns ``keys, window_start, window_end`` and the columns of ``schema``.
    """
    group = [*keys, *BOUNDS]
    timed = _windowed(rows, time, size).where(F.col(BOUNDS[0]).isNotNull())
    kinds = to_arrow_schema(T.StructType.fromDDL(schema))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}

        def sent() -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*states), types)]
            packed = pa.array([pickle.dumps(state) for state in states.values()], pa.binary())
            states.clear()
            return pa.RecordBatch.from_arrays([*columns, packed], names=[*group, "state"])

        for batch in batches:
            types = [batch.schema.field(c).type for c in group]
            numbered = pa.Table.from_batches([batch.select(group)]).append_column("at", pa.array(range(batch.num_rows)))
            places = numbered.group_by(group).aggregate([("at", "list")])
            for *key, at in zip(*[places[c].to_pylist() for c in group], places["at_list"]):
                state = states.pop(tuple(key), None)
                states[tuple(key)] = accumulator.add(accumulator.create() if state is None else state, batch.take(at.values))
                if len(states) >= HELD:
                    yield sent()
        if states:
            yield sent()

    def merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = accumulator.create()
        for batch in batches:
            for state in batch["state"].to_pylist():
                total = accumulator.merge(total, pickle.loads(state))
        yield _named(key, group, pa.RecordBatch.from_pylist([accumulator.result(total)], kinds), kinds)

    states = timed.mapInArrow(partial, _result(timed, group, "state binary"))
    return states.groupBy(*group).applyInArrow(merged, _result(timed, group, schema))
