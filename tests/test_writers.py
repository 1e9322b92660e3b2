"""Jobs that land their results: parsed rows and quarantined rows together account for every input."""

import os

from eddy.plans import statuses, trades, words


def test_status_parse_lands_parsed_and_quarantined_messages(spark, data_root, tmp_path):
    path = os.path.join(data_root, "odd")
    parsed, quarantine = str(tmp_path / "parsed"), str(tmp_path / "quarantine")
    statuses.write_parsed_statuses(spark, path, parsed, quarantine)
    p, q = spark.read.parquet(parsed), spark.read.parquet(quarantine)
    messages = spark.read.parquet(os.path.join(path, "status_feed.parquet")).select("partition", "offset").distinct()
    assert p.count() + q.count() == messages.count()
    assert q.where("corrupt IS NULL").count() == 0 and "corrupt" in q.columns
    assert p.select("partition", "offset").intersect(q.select("partition", "offset")).count() == 0


def test_trade_ingest_lands_trades_and_rejects(spark, data_root, tmp_path):
    path = os.path.join(data_root, "odd")
    good, bad = str(tmp_path / "trades"), str(tmp_path / "rejects")
    trades.write_trades(spark, path, good, bad)
    t, r = spark.read.parquet(good), spark.read.parquet(bad)
    assert sorted(map(tuple, t.collect()), key=str) == \
        sorted(map(tuple, trades.trade_csv_ingest(spark, path).collect()), key=str)
    assert sorted(map(tuple, r.collect()), key=str) == \
        sorted(map(tuple, trades.trade_quarantine(spark, path).collect()), key=str)
    lines = spark.read.parquet(os.path.join(path, "trade_lines.parquet"))
    skipped = lines.dropDuplicates(["file_name", "line_no"]).where("line LIKE '#%' OR length(line) < 2").count()
    assert t.count() + r.count() + skipped == lines.select("file_name", "line_no").distinct().count()
