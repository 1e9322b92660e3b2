"""Manifests, source distances and learned quality scores against plain definitions on made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import divergence, manifest, preference
from eddy.llm.divergence_sql import SOURCE_DIVERGENCE_SQL
from tests.oracle import assert_same

DOCS = "doc_id long, source string, lang string, n_chars long, text string, root string, score string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def hash_up(nodes):
    """The top digest and each node's siblings by level, from whole lists."""
    level, below, paths = list(nodes), [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(level) > 1:
        runs = [range(a, min(a + 3, len(level))) for a in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(level[k] for k in run if k < i), "".join(level[k] for k in run if k > i)))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        level = [sha(*[level[i] for i in run]) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_tree_built_from_lists(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rng = random.Random(levels)
    rows = [(i, rng.choice(["b", "b", "b", "é", "", None]), None, i, rng.choice(["x\ny", "-", "", None, "z"])) for i in rng.sample(range(900), 130)]
    rows += [(5000, "lone", "en", 1, "a\nb"), (5001, "twice", None, None, "c"), (5001, "twice", None, None, "c"), (None, "b", None, None, None)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)
    received = docs.withColumn("got", F.when(F.col("doc_id") % 2 == 0, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in {r[1] for r in rows}}
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: hash_up([leaf_of(r) for r in groups[s]]) for s in names}
    root, above = hash_up([trees[s][0] for s in names])
    want = []
    for s, tail in zip(names, above):
        for r, path in zip(groups[s], trees[s][1]):
            changed = r[4] is not None and "\n" in r[4] and r[0] is not None and r[0] % 2 == 0
            folded = leaf_of((*r[:4], r[4].replace("\n", "")) if changed else r)
            for left, right in path + tail:
                folded = sha(left, folded, right)
            want.append((r[0], leaf_of(r), trees[s][0], root, sha(*[a + b for a, b in path + tail]), folded, not changed))
    got = [tuple(r) for r in manifest.audit_received(received, "got").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert manifest.audit_received(received.limit(0), "got").count() == 0


@pytest.mark.parametrize("terms_per_task, cells", [(5_000, 1_000_000), (7, 12)])
def test_source_distances_match_their_statement(spark, data_root, monkeypatch, terms_per_task, cells):
    monkeypatch.setattr(divergence, "TERMS_PER_TASK", terms_per_task)
    monkeypatch.setattr(divergence, "CELLS", cells)
    folder = os.path.join(data_root, "sf0.001" if cells > 100 else "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumn("item", F.lit("clash"))
    assert_same(divergence.source_divergence(docs), folder, SOURCE_DIVERGENCE_SQL)


def test_sources_without_common_terms_are_at_distance_zero(spark):
    docs = spark.createDataFrame([("A b1b", "a", "x"), (None, None, "x"), ("", "c", "x"), ("12", "a", "y")], "text string, source string, lang string")
    got = sorted(tuple(r) for r in divergence.source_divergence(docs).collect())
    names = ["", "a", "c"]
    assert got == sorted(("x", s, "pair", t, 0, rank) for s in names for rank, t in enumerate([t for t in names if t != s], 1))
    assert divergence.source_divergence(docs.limit(0)).count() == 0
    assert divergence.terms("Aé-B\x00c\xa0D_ ÀB".encode()) == ["aé".encode(), b"b", "c\xa0d".encode(), "Àb".encode()]


def test_features_do_not_depend_on_slices(monkeypatch):
    text = "One two two. Three!\nFOUR 5 % é" * 40
    whole = preference.text_features(text)
    monkeypatch.setattr(preference, "SLICE", 7)
    assert np.allclose(preference.text_features(text), whole)
    assert np.isfinite(preference.text_features("")).all() and len(whole) == preference.FEATURES


def test_weights_recover_the_model_that_made_the_preferences():
    rng = np.random.default_rng(1)
    true, left, right = np.array([2.0, -1.0, 0.0]), rng.normal(size=(40_000, 3)), rng.normal(size=(40_000, 3))
    wins = rng.random(40_000) < 1 / (1 + np.exp(-(left - right) @ true))
    better, worse = np.where(wins[:, None], left, right), np.where(wins[:, None], right, left)
    assert np.abs(preference.fit_preferences(better, worse) - true).max() < 0.1


def test_quality_scores_of_held_out_documents(spark, sf_dir):
    scored = preference.document_preferences(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r["predicted"] == r["quality"] for r in rows) >= 0.97 * len(rows)


def test_scores_of_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " \n", "a"), (3, "word " * 300_000, "a"), (3, "Fine.", "a")], "doc_id long, text string, score string")
    model = preference.quality_model(spark.createDataFrame([("a", None), (None, 1), ("b", 1)], "text string, quality int"))
    rows = {(r["doc_id"], (r["text"] or "")[:1]): (r["score"], r["predicted"]) for r in preference.score_quality(docs, model).collect()}
    assert rows[1, ""] == rows[2, " "] == (0.0, 0) and rows[3, "F"] == rows[3, "w"]
    assert preference.score_quality(docs.limit(0), model).count() == 0
