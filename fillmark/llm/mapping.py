"""Run numpy code over the text column of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fillmark.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Makes the function that a task applies to each of its text columns; called once per task.
Prepare = Callable[[], Callable[[pa.Array], Sequence]]


def add_text_columns(rows: DataFrame, text: str, added: T.StructType, prepare: Prepare) -> DataFrame:
    """``rows`` without their text column, plus the columns that ``prepare()(texts)`` gives for it."""
    kept = [i for i, c in enumerate(rows.columns) if c != text]
    place = rows.columns.index(text)
    names = [rows.columns[i] for i in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(batch.column(place))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *arrays], names)

    return rows.mapInArrow(run, T.StructType([rows.schema[i] for i in kept] + added.fields))


def keep_rows(rows: DataFrame, text: str, prepare: Prepare) -> DataFrame:
    """The rows for whose text ``prepare()(texts)`` gives true, with all their columns as they were."""
    place = rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            yield batch.filter(pa.array(np.asarray(work(batch.column(place)), bool)))

    return rows.mapInArrow(run, rows.schema)
