"""Adapters for plugging user Python logic into the jobs, on Arrow batches.

* ``flat_map``: a table function, one input row to any number of rows (``mapInPandas``).
* ``keep_where``: a vectorised user predicate (a boolean pandas UDF).
* ``combine_per_key``: an associative aggregate with ``init``, ``combine`` and
  ``zero``; partials are folded inside each task before the shuffle, so a hot
  key sends one partial per batch, never all of its rows.
* ``keyed_state``: per-key state with user update logic and timeouts on a
  stream (``applyInPandasWithState``).

Built-in column functions stay the fast path; these are for logic they
cannot express. For logic that depends on the order of a key's rows, see
``eddy.operators.folds.fold_in_order``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it returns any number of rows of ``schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def keep_where(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series], columns: list[str]) -> DataFrame:
    """Keep the rows for which ``predicate`` (given ``columns`` as a pandas DataFrame) is true."""
    test = F.pandas_udf(lambda frame: predicate(frame).astype(bool), T.BooleanType())
    return df.where(test(F.struct(*[F.col(c) for c in columns])))


def combine_per_key(df: DataFrame, keys: list[str], value_col: str, init: Callable, combine: Callable,
                    zero, value_type: T.DataType, out: str = "value") -> DataFrame:
    """Fold ``combine(init(v), ...)`` per key, starting from ``zero``, with partials before the shuffle.

    ``combine`` must be associative and ``zero`` its identity; values are
    Python scalars of ``value_type``. Keys with no rows do not appear.
    """
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(out, value_type)])

    def fold(values) -> object:
        acc = zero
        for v in values:
            acc = combine(acc, v)
        return acc

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.assign(_init=[init(v) for v in batch[value_col]])
            grouped = batch.groupby(keys, dropna=False, sort=False)["_init"].agg(lambda s: fold(s))
            yield grouped.rename(out).reset_index()[keys + [out]]

    def final(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[:1][keys].copy()
        row[out] = [fold(group[out])]
        return row

    partials = df.select(*keys, value_col).mapInPandas(partial, schema)
    return partials.groupBy(*keys).applyInPandas(final, schema)


def keyed_state(stream: DataFrame, keys: list[str], update: Callable, output_schema: T.StructType | str,
                state_schema: T.StructType | str, output_mode: str = "update",
                timeout: str = "NoTimeout") -> DataFrame:
    """Run ``update(key, batches, state)`` per key on each micro-batch, with state kept across batches.

    ``update`` follows ``applyInPandasWithState``: it reads and updates
    ``state`` (and may set a timeout) and yields pandas DataFrames of
    ``output_schema``. Each call sees one key's rows of one micro-batch.
    """
    return stream.groupBy(*keys).applyInPandasWithState(update, output_schema, state_schema, output_mode, timeout)
