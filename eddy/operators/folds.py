"""Ordered folds by user code: one pass over each key's rows, in order, with constant memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Result rows handed back at a time.
OUT_ROWS = 10_000


def fold_in_order(df: DataFrame, keys: list[str], order: list[str | Column], fold: Callable[[Iterator[dict]], Iterable[dict]],
                  schema: T.StructType) -> DataFrame:
    """Run ``fold`` over the rows of every key, sorted by ``order``, and return the rows of ``schema`` it yields.

    ``fold`` gets an iterator of rows as dicts and may yield at any time, so
    it can emit a running value per row or one result after the last. Rows
    arrive in Arrow batches; a key may span many of them, and nothing but what
    ``fold`` itself remembers is carried from one to the next. One key is
    folded in one task, since each step may depend on the one before: where an
    order has places at which a fold starts afresh, number the stretches
    between them and add that number to ``keys``. Null is a key like any other.
    """
    arrow, key = to_arrow_schema(schema), itemgetter(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for _, group in groupby(rows, key) for result in fold(group))
        while some := list(islice(results, OUT_ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
