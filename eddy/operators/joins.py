"""One-to-one stream joins: plain, with a timeout, and the rows they reject.

``single_join`` joins sides on the fields they all share, using the earliest
row of each side per key. ``timeout_join`` pairs sides only when they arrive
within a timeout of an entry's first row, and reports every unused row;
``eddy.streaming.timeout_join`` does the same on streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.operators.folds import fold_in_order
from eddy.operators.sequence import RANGE_SHIFT, running_in_blocks, write_in_order


def common_keys(sides: list[DataFrame], exclude: tuple[str, ...] = ()) -> list[str]:
    """The fields present on every side, in the first side's order."""
    shared = reduce(lambda a, b: a & b, (set(s.columns) for s in sides))
    keys = [c for c in sides[0].columns if c in shared and c not in exclude]
    if not keys:
        raise ValueError("the sides share no field to join on")
    return keys


def earliest_per_side(side: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """The earliest row per key by ``order_col``; ties take the smaller value, nulls last."""
    order = [F.col(order_col)]
    for v in value_cols:
        order += [F.col(v).isNull(), F.col(v)]
    first = F.min(F.struct(*order, *[F.col(v).alias(f"_v_{v}") for v in value_cols]))
    agg = side.groupBy(*keys).agg(first.alias("_f"))
    return agg.select(*keys, *[F.col(f"_f._v_{v}").alias(v) for v in value_cols])


def single_join(sides: list[DataFrame], out_fields: list[str], order_col: str = "event_time") -> DataFrame:
    """Inner join of one row per key and side on the shared fields (null-safe keys)."""
    keys = common_keys(sides, exclude=(order_col,))
    firsts = []
    for s in sides:
        values = [c for c in s.columns if c not in keys and c != order_col]
        firsts.append(earliest_per_side(s, keys, order_col, values))
    available = set(keys).union(*[set(f.columns) for f in firsts])
    missing = [f for f in out_fields if f not in available]
    if missing:
        raise ValueError(f"output fields not on any side: {missing}")
    result = firsts[0]
    for other in firsts[1:]:
        cond = reduce(lambda a, b: a & b, [result[k].eqNullSafe(other[k]) for k in keys])
        result = result.join(other, cond, "inner").select(
            *[result[k] for k in keys],
            *[result[c] for c in result.columns if c not in keys],
            *[other[c] for c in other.columns if c not in keys])
    return result.select(*out_fields)


JOIN_RESULT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("first_us", T.LongType()),
    T.StructField("matched_us", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("event_us", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class Pairing:
    """Pairs one person's rows, given in order; ``entry`` is the row that waits for the other side.

    Rows are dicts with person_id, side, t (microseconds) and value; methods
    return rows of ``JOIN_RESULT``.
    """

    def __init__(self, timeout_us: int, entry: dict | None = None):
        self.timeout_us, self.entry = timeout_us, entry

    def add(self, row: dict) -> list[dict]:
        out = self.expire() if self.entry and row["t"] - self.entry["t"] > self.timeout_us else []
        if not self.entry:
            self.entry = row
        elif row["side"] == self.entry["side"]:
            out.append(reject(row, "duplicate"))
        else:
            sides = {r["side"]: r["value"] for r in (self.entry, row)}
            age = None if sides["age"] is None else int(sides["age"])
            out.append({"kind": "pair", "person_id": row["person_id"], "gender": sides["gender"], "age": age,
                        "first_us": self.entry["t"], "matched_us": row["t"]})
            self.entry = None
        return out

    def expire(self) -> list[dict]:
        """Give up on the waiting row, if there is one."""
        out, self.entry = [reject(self.entry, "expired")] if self.entry else [], None
        return out


def reject(row: dict, reason: str) -> dict:
    return {"kind": "reject", "person_id": row["person_id"], "side": row["side"],
            "event_us": row["t"], "value": row["value"], "reason": reason}


def both_sides(gender: DataFrame, age: DataFrame) -> DataFrame:
    """The rows of both sides as person_id, event_time, side and value (text)."""
    return (gender.select("person_id", "event_time", F.lit("gender").alias("side"), F.col("gender").alias("value"))
            .unionByName(age.select("person_id", "event_time", F.lit("age").alias("side"), F.col("age").cast("string").alias("value"))))


def null_key_rejects(rows: DataFrame) -> DataFrame:
    """Rows without a person, which can never pair, as rows of ``JOIN_RESULT``."""
    known = {"kind": F.lit("reject"), "side": F.col("side"), "event_us": F.unix_micros("event_time"), "value": F.col("value"), "reason": F.lit("null_key")}
    return rows.where("person_id is null").select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in JOIN_RESULT])


def with_times(results: DataFrame) -> DataFrame:
    return results.select("*", *[F.timestamp_micros(f"{n}_us").alias(f"{n}_time") for n in ("first", "matched", "event")])


def key_segments(keyed: DataFrame, timeout_us: int) -> DataFrame:
    """Number each person's runs of rows less than the timeout apart (``segment``), in parallel per range of rows.

    A row's predecessor is found inside its range or, for the first row of a
    range, as the last time of the person's previous range in a small table;
    segment numbers are then a running sum of the gaps. No step gathers all
    rows of one person.
    """
    b = write_in_order(keyed, ["person_id", "t"]).withColumn("_range", F.shiftright("_at", RANGE_SHIFT))
    in_range = Window.partitionBy("person_id", "_range").orderBy("_at")
    last = b.groupBy("person_id", "_range").agg(F.max("t").alias("_last"))
    before = last.select("person_id", "_range", F.lag("_last").over(
        Window.partitionBy("person_id").orderBy("_range")).alias("_range_prev"))
    b = b.withColumn("_prev", F.lag("t").over(in_range)).join(before, ["person_id", "_range"])
    gap = F.coalesce(F.col("t") - F.coalesce("_prev", "_range_prev") > timeout_us, F.lit(False)).cast("int")
    return (running_in_blocks(b, ["person_id"], ["_at"], F.col("_range"), gap, "segment")
            .select(*keyed.columns, "segment"))


def timeout_join(gender: DataFrame, age: DataFrame, timeout_s: int = 30) -> DataFrame:
    """Pairs and rejects of the timeout join of the gender and age sides.

    Rows of one person are cut into segments wherever two consecutive rows are
    more than the timeout apart: an entry can never span such a gap, so the
    segments are paired independently and a busy person is spread over tasks.
    A segment is paired in one pass that remembers only the waiting row.
    """
    timeout_us = timeout_s * 1_000_000

    def pair(rows: Iterator[dict]) -> Iterator[dict]:
        pairing = Pairing(timeout_us)
        for row in rows:
            yield from pairing.add(row)
        yield from pairing.expire()

    rows = both_sides(gender, age)
    keyed = rows.where("person_id is not null").withColumn("t", F.unix_micros("event_time")).drop("event_time")
    paired = fold_in_order(key_segments(keyed, timeout_us), ["person_id", "segment"],
                           ["t", F.desc("side"), F.asc_nulls_last("value")], pair, JOIN_RESULT)
    return with_times(paired.unionByName(null_key_rejects(rows)))
