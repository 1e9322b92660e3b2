"""Trades whose price moved far enough from the last reported one.

What is reported depends on every trade before, so a symbol cannot simply be
cut in pieces. But a stretch of its trades can be summed up without knowing the
reference that enters it: a reference is first replaced by a trade with the
highest or lowest price so far, and from there on all is fixed. So stretches
are summed up in parallel, a short pass over the sums tells each stretch its
first reference, and the stretches are then reported in parallel.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.operators.folds import fold_in_order
from eddy.operators.sequence import RANGE_SHIFT, write_in_order

_SUMS = T.StructType().add("symbol", "string").add("stretch", "long").add("step", "long").add("price", "double").add("leaves", "double")
_STARTS = T.StructType().add("symbol", "string").add("stretch", "long").add("enters", "double")
_REPORTS = (T.StructType().add("file_name", "string").add("line_no", "long").add("symbol", "string").add("trade_time", "timestamp")
            .add("reference", "double").add("price", "double"))


def _moved(price: float, reference: float, least: float) -> bool:
    return abs(price - reference) / reference >= least


def _sum_up(least: float):
    def fold(rows: Iterator[dict]) -> Iterator[dict]:
        """Every price that may replace the entering reference, in order, with the reference that then leaves the stretch."""
        prices: list[float] = []
        groups: dict[float, list[int]] = {}  # current reference -> the steps that led to it
        order: list[float] = []  # those references, sorted
        for row in rows:
            price, arrived = row["price"], []
            # The references farthest from the price are at the ends.
            while order and _moved(price, order[0], least):
                arrived.append(groups.pop(order.pop(0)))
            while order and _moved(price, order[-1], least):
                arrived.append(groups.pop(order.pop()))
            if not prices or price > high or price < low:
                high, low = (max(high, price), min(low, price)) if prices else (price, price)
                arrived.append([len(prices)])
                prices.append(price)
            if arrived:
                if price not in groups:
                    insort(order, price)
                    groups[price] = []
                longest = max([groups[price], *arrived], key=len)
                for steps in [groups[price], *arrived]:
                    if steps is not longest:
                        longest += steps
                groups[price] = longest
        leaves = {step: reference for reference, steps in groups.items() for step in steps}
        for step, price in enumerate(prices):
            yield {"symbol": row["symbol"], "stretch": row["stretch"], "step": step, "price": price, "leaves": leaves[step]}

    return fold


def _hand_over(least: float):
    def fold(sums: Iterator[dict]) -> Iterator[dict]:
        """The reference that enters each stretch; the first one has none."""
        reference = None
        for stretch, steps in groupby(sums, itemgetter("stretch")):
            enters, left = reference, False
            for row in steps:
                if not left and (enters is None or _moved(row["price"], enters, least)):
                    reference, left = row["leaves"], True
            yield {"symbol": row["symbol"], "stretch": stretch, "enters": enters}

    return fold


def _report(least: float):
    def fold(rows: Iterator[dict]) -> Iterator[dict]:
        reference = None
        for i, row in enumerate(rows):
            reference = row["enters"] if i == 0 else reference
            if reference is None:
                reference = row["price"]
            elif _moved(row["price"], reference, least):
                yield {name: row[name] for name in _REPORTS.names if name != "reference"} | {"reference": reference}
                reference = row["price"]

    return fold


def price_moves(trades: DataFrame, least: float = 0.05) -> DataFrame:
    """Trades at least the share ``least`` away from their symbol's last reported price, with that ``reference``.

    ``trades`` has file_name, line_no, symbol, trade_time and a price above 0.
    They count in order of time, file name and line; the first one of a symbol
    is its first reference and is not reported.
    """
    columns = [F.col(name) for name in _REPORTS.names if name != "reference"]
    rows = write_in_order(trades.select(*columns), ["symbol", "trade_time", "file_name", "line_no"], "ordered-trades")
    rows = rows.withColumn("stretch", F.shiftright("_at", RANGE_SHIFT))
    sums = fold_in_order(rows.select("symbol", "stretch", "_at", "price"), ["symbol", "stretch"], ["_at"], _sum_up(least), _SUMS)
    starts = fold_in_order(sums, ["symbol"], ["stretch", "step"], _hand_over(least), _STARTS)
    return fold_in_order(rows.join(starts, ["symbol", "stretch"]), ["symbol", "stretch"], ["_at"], _report(least), _REPORTS)
