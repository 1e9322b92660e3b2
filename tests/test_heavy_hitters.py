"""Stop words, Bloom filter and Count-Min sketches: exact jobs against DuckDB, approximate ones against their laws."""

import os

import pytest
from pyspark.errors import PySparkException

from eddy.operators import bloom, sketches
from eddy.plans import heavy_hitters as hh
from eddy.plans import heavy_hitters_sql as hs
from tests.oracle import assert_same, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [(hh.stop_word_list_load, hs.STOP_WORD_LIST_LOAD_SQL),
                                     (hh.stop_word_filter, hs.STOP_WORD_FILTER_SQL)],
                         ids=["stop_word_list_load", "stop_word_filter"])
def test_exact_jobs(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_sketch_laws(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _, rows = duckdb_rows(path, hs.SKETCH_ITEM_COUNTS_SQL)
    truth = dict(rows)
    n = sum(truth.values())
    cells = hh.cms_build(spark, path).toPandas()
    assert len(cells) == 150 * 100
    assert set(cells.groupby("row")["count"].sum()) == {n}
    audit = hh.sketch_accuracy_audit(spark, path).toPandas()
    assert dict(zip(audit.word, audit.true_count)) == truth
    assert (audit.error >= 0).all() and (audit.error == audit.estimate - audit.true_count).all()
    assert audit.within.all()
    merged = hh.cms_merge(spark, path).toPandas().sort_values(["row", "bucket"])["count"].tolist()
    assert merged == cells.sort_values(["row", "bucket"])["count"].tolist()
    bounds = hh.cms_error_bounds(spark, path).collect()[0]
    assert (bounds.width, bounds.depth, bounds.total) == (100, 150, n)
    assert bounds.error_bound == pytest.approx(0.02 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_top_k_and_estimates(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    _, rows = duckdb_rows(path, hs.SKETCH_ITEM_COUNTS_SQL)
    truth = dict(rows)
    bound = 0.02 * sum(truth.values())
    top = hh.heavy_hitter_words(spark, path).toPandas()
    assert top["rank"].tolist() == list(range(1, 11))
    assert top.estimate.is_monotonic_decreasing
    for word, est in zip(top.word, top.estimate):
        assert truth[word] <= est <= truth[word] + bound
    weakest = min(truth[w] for w in top.word)
    missing = [w for w, c in truth.items() if c > weakest + bound and w not in set(top.word)]
    assert not missing
    answers = hh.cms_top_k(spark, path).toPandas()
    for _, one in answers.groupby("request_id"):
        assert one.sort_values("rank")[["rank", "word", "estimate"]].values.tolist() == \
            top[["rank", "word", "estimate"]].values.tolist()
    for row in hh.cms_estimate(spark, path).collect():
        assert truth.get(row.word, 0) <= row.estimate <= truth.get(row.word, 0) + bound


@pytest.mark.parametrize("folder", FOLDERS)
def test_bloom_filter_has_no_false_negatives(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stop = {r[0] for r in duckdb_rows(path, hs.STOP_WORD_LIST_LOAD_SQL)[1]}
    words = {r[0] for r in duckdb_rows(path, hs.STATUS_WORDS_SQL)[1]}
    flags = {r.word: r.maybe_stop for r in hh.bloom_filter_stop_words(spark, path).collect()}
    assert set(flags) == words
    assert all(flags[w] for w in words & stop)
    others = [w for w in words - stop]
    assert sum(flags[w] for w in others) <= 0.001 * len(others) + 1


def test_sketch_on_built_rows(spark):
    spec = sketches.CountMinSpec(depth=4, width=8, seed=7)
    # One hot item, a null item, an empty string and a weight of zero.
    rows = [("hot", 5)] * 40 + [("a", 1), ("b", 2), ("", 3), (None, 9), ("c", 0)]
    items = spark.createDataFrame(rows, "item string, w long")
    cells = sketches.build(items, "item", spec, weight_col="w")
    got = cells.toPandas()
    assert len(got) == 32 and set(got.groupby("row")["count"].sum()) == {200 + 1 + 2 + 3}
    est = {r.item: r.estimate for r in sketches.estimate(
        spark.createDataFrame([("hot",), ("a",), ("zzz",), (None,)], "item string"), "item", cells, spec).collect()}
    assert est["hot"] >= 200 and est["a"] >= 1 and est["zzz"] >= 0 and est[None] is None
    top = sketches.top_k(items, "item", cells, spec, 1).collect()
    assert top[0]["item"] == "hot" and top[0]["rank"] == 1


def test_sketch_rejects_negative_weights_and_mixed_parameters(spark):
    spec = sketches.CountMinSpec(depth=2, width=4, seed=1)
    bad = spark.createDataFrame([("x", -1)], "item string, w long")
    with pytest.raises(PySparkException):
        sketches.build(bad, "item", spec, weight_col="w").collect()
    cells = sketches.build(spark.createDataFrame([("x",)], "item string"), "item", spec)
    with pytest.raises(ValueError):
        sketches.merge([(cells, spec), (cells, sketches.CountMinSpec(depth=2, width=4, seed=2))])


def test_sketch_sizing_and_round_trip(spark, tmp_path):
    spec = sketches.CountMinSpec.for_error(eps=0.02, confidence=1 - 2 ** -20, seed=100)
    assert (spec.width, spec.depth) == (100, 20)
    assert spec.confidence == 1 - 2 ** -20
    small = sketches.CountMinSpec(depth=3, width=5, seed=4)
    cells = sketches.build(spark.createDataFrame([("p",), ("q",), ("p",)], "item string"), "item", small)
    sketches.save(cells, small, str(tmp_path / "sketch"))
    back, back_spec = sketches.load(spark, str(tmp_path / "sketch"))
    assert back_spec == small
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))


def test_estimate_join_path_matches_inline_path(spark, monkeypatch):
    spec = sketches.CountMinSpec(depth=3, width=16, seed=9)
    items = spark.createDataFrame([(w,) for w in "abcabcaxyz"], "item string")
    cells = sketches.build(items, "item", spec)
    probes = spark.createDataFrame([("a",), ("b",), ("q",), (None,)], "item string")
    inline = {r.item: r.estimate for r in sketches.estimate(probes, "item", cells, spec).collect()}
    monkeypatch.setattr(sketches, "MAX_INLINE_CELLS", 0)
    joined = {r.item: r.estimate for r in sketches.estimate(probes, "item", cells, spec).collect()}
    assert inline == joined


def test_bloom_on_built_rows(spark):
    spec = bloom.BloomSpec(bits=64 * 3 + 5, hashes=3, seed=2)
    members = spark.createDataFrame([("the",), ("and",), ("the",), (None,), ("",)], "w string")
    filt = bloom.build(members, "w", spec)
    assert filt.count() == spec.words
    probes = spark.createDataFrame([("the",), ("and",), ("",), (None,), ("zebra",)], "w string")
    got = {r.w: r.maybe_member for r in bloom.might_contain(probes, "w", filt, spec).collect()}
    assert got["the"] and got["and"] and got[""] and got[None] is None


def test_bloom_join_path_matches_inline_path(spark, monkeypatch):
    spec = bloom.BloomSpec(bits=300, hashes=2, seed=5)
    members = spark.createDataFrame([(w,) for w in ["of", "the", "and", "to"]], "w string")
    filt = bloom.build(members, "w", spec)
    probes = spark.createDataFrame([(w,) for w in ["of", "the", "zzz", "qq", "and", None]], "w string")
    inline = {r.w: r.maybe_member for r in bloom.might_contain(probes, "w", filt, spec).collect()}
    monkeypatch.setattr(bloom, "MAX_INLINE_WORDS", 0)
    joined = {r.w: r.maybe_member for r in bloom.might_contain(probes, "w", filt, spec).collect()}
    assert inline == joined
