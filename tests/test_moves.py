"""Reported price moves against a plain loop over each symbol's trades."""

import datetime as dt
import os
import random

import pytest

from eddy.operators.moves import price_moves
from eddy.plans import trades


def _reported(rows):
    references, found = {}, []
    for time, file, line, symbol, price in sorted(rows):
        reference = references.setdefault(symbol, price)
        if abs(price - reference) / reference >= 0.05:
            found.append((file, line, symbol, time, reference, price))
            references[symbol] = price
    return sorted(found)


@pytest.mark.parametrize("spread", [0.004, 0.06])
def test_moves_across_stretches(spark, spread, request):
    # Small ranges are not joined, so that a symbol spans several stretches.
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda before=spark.conf.get(joined): spark.conf.set(joined, before))
    spark.conf.set(joined, "false")
    rng, price, rows = random.Random(3), 100.0, []
    start = dt.datetime(2026, 3, 2)
    for i in range(6000):
        price = round(max(price * (1 + rng.uniform(-spread, spread)), 1.0), 2)
        # One symbol has most rows; times repeat.
        rows.append((start + dt.timedelta(seconds=i // 3), f"f{i % 2}", i, rng.choice("AAAAAAAB"), price))
    rows += [(start, "f0", 9000, "C", 5.0), (start, "f0", 9001, "D", 20.0), (start, "f0", 9002, "D", 21.0), (start, "f1", 1, "D", 19.95)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "trade_time timestamp, file_name string, line_no long, symbol string, price double")
    found = sorted(tuple(r) for r in price_moves(df).collect())
    assert found == _reported(rows) and found
    assert price_moves(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_of_the_trade_files(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [(r["trade_time"], r["file_name"], r["line_no"], r["symbol"].upper(), r["price"])
            for r in trades.trade_csv_ingest(spark, path).where("price > 0").collect()]
    assert sorted(tuple(r) for r in trades.reported_price_moves(spark, path).collect()) == _reported(rows)
