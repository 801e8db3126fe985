"""Bringing two tables together by group, with only one of them in a task's memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

GROUP_COLUMN = "_group"

# A group's batches of rows and its held table -> the columns of one output batch after another.
CogroupFunction = Callable[[Iterator[pa.RecordBatch], pa.Table], Iterable[list]]


def cogroup_in_batches(
    rows: DataFrame,
    held: DataFrame,
    compute: CogroupFunction,
    schema: str,
    groups: int | None = None,
) -> DataFrame:
    """What ``compute`` makes of each ``GROUP``, a number from 0, that occurs in both tables.

    A cogroup would load both sides whole. Here ``rows`` arrive batch by batch, so a group may have
    any number of them. If the number of ``groups`` is given, each gets a task of its own.
    """
    fields = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(fields)

    def wrapped(
        side: DataFrame, turn: int, as_held: Column, as_row: Column
    ) -> DataFrame:
        run = (2 * col(GROUP_COLUMN).cast("long") + turn).alias("run")
        return side.select(
            GROUP_COLUMN, run, as_held.alias("held"), as_row.alias("row")
        )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        awaited, table = None, None
        for run, pieces in groupby(_split_batches_by_group(batches), itemgetter(0)):
            parts = map(itemgetter(1), pieces)
            if run % 2 == 0:
                # A copy, since a view would keep the whole batch that it came in alive.
                awaited = run + 1
                table = pa.table(pa.concat_batches(list(parts)))
            elif run == awaited:
                for columns in compute(parts, table):
                    yield pa.record_batch(columns, schema=arrow_schema)

    first = wrapped(
        held, 0, struct(held.drop(GROUP_COLUMN).columns), _placeholder_row(rows)
    )
    both = first.union(
        wrapped(
            rows, 1, _placeholder_row(held), struct(rows.drop(GROUP_COLUMN).columns)
        )
    )
    dealt = (
        both.repartitionById(groups, GROUP_COLUMN)
        if groups
        else both.repartition(GROUP_COLUMN)
    )
    return dealt.sortWithinPartitions("run").drop(GROUP_COLUMN).mapInArrow(meet, fields)


def _placeholder_row(side: DataFrame) -> Column:
    """A stand-in for a row. Its arrays are empty, as runs of null arrays are slow to convert."""

    def nothing(kind: DataType) -> Column:
        return (array() if isinstance(kind, ArrayType) else lit(None)).cast(kind)

    fields = side.drop(GROUP_COLUMN).schema.toNullable()
    return struct([nothing(field.dataType).alias(field.name) for field in fields])


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut wherever the group or the side changes, with that side's columns."""
    for batch in batches:
        runs = batch["run"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(runs, prepend=-1)), len(runs)]
        ):
            side = batch["row" if runs[start] % 2 else "held"]
            yield int(runs[start]), pa.RecordBatch.from_struct_array(side[start:stop])
