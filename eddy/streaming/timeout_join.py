"""The timeout join of two profile streams, with one waiting row per person kept as state."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators.joins import JOIN_RESULT, Pairing, both_sides, null_key_rejects, with_times
from eddy.streaming.batch_table import BATCH_COL, write_batch
from eddy.streaming.jobs import file_stream, start_query


def _in_order(row: dict) -> tuple:
    """Rows of one time: gender first, then by value, nulls last."""
    return row["t"], row["side"] == "age", row["value"] is None, row["value"] or ""


def _pair_as_time_passes(timeout_us: int):
    """Per person: rows wait until no earlier one can come, are then paired in time order, and expire by timer."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else {"entry": None, "rows": []}
        for batch in batches:
            held["rows"] += [{"person_id": int(key[0]), "side": side, "t": int(t), "value": value}
                             for side, t, value in zip(batch["side"], batch["t"], batch["value"])]
        passed = state.getCurrentWatermarkMs() * 1000
        rows, pairing, out = sorted(held["rows"], key=_in_order), Pairing(timeout_us, held["entry"]), []
        due = sum(row["t"] <= passed for row in rows)
        for row in rows[:due]:
            out += pairing.add(row)
        if pairing.entry and pairing.entry["t"] + timeout_us <= passed:
            out += pairing.expire()
        waiting = rows[due:]
        if waiting or pairing.entry:
            state.update((json.dumps({"entry": pairing.entry, "rows": waiting}),))
            next_us = min([row["t"] for row in waiting[:1]] + [entry["t"] + timeout_us for entry in [pairing.entry] if entry])
            state.setTimeoutTimestamp(max(-(-next_us // 1000), passed // 1000 + 1))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=JOIN_RESULT.fieldNames()).astype({"age": "Int32", "first_us": "Int64", "matched_us": "Int64", "event_us": "Int64"})

    return update


def join_profiles(spark: SparkSession, gender: str, age: str, table: str, checkpoint: str, timeout_s: int = 30, late_s: int = 3600,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pair the gender and age streams as ``eddy.operators.joins.timeout_join`` does, and write the rows it rejects.

    A row is settled once the newest event time is ``late_s`` past it: later
    rows of that time are dropped and counted in the query's progress, so
    choose ``late_s`` above the feeds' delays. State holds, per person, the
    waiting row and those of the last ``late_s`` seconds.
    """
    rows = both_sides(*[file_stream(spark, path, max_files_per_trigger) for path in (gender, age)])
    rows = rows.withWatermark("event_time", f"{late_s} seconds")
    paired = (rows.where("person_id is not null").withColumn("t", F.unix_micros("event_time")).groupBy("person_id")
              .applyInPandasWithState(_pair_as_time_passes(timeout_s * 1_000_000), JOIN_RESULT, "held string", "append", "EventTimeTimeout"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    return start_query(paired.unionByName(null_key_rejects(rows)), checkpoint, each, available_now=available_now)


def joined_profiles(spark: SparkSession, table: str) -> DataFrame:
    """Pairs and rejects written so far, as ``timeout_join`` returns them."""
    return with_times(spark.read.parquet(table).drop(BATCH_COL))
