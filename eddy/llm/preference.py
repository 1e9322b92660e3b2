"""Quality scores learned from preferences between texts (Bradley-Terry model).

The chance that one text is preferred to another is the logistic function of
the difference of their scores. A score is linear in how characters follow one
another and how words repeat, so it reads any language. Pairs may come from
judges, or from labels: every good text is then preferred to every bad one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import read_table

# Labelled texts that training reads at most, and pairs it draws from them.
TRAINING_TEXTS, TRAINING_PAIRS = 20_000, 200_000
# The score at the cut between preferred and other texts.
CUT_SCORE = 0.3
# Characters of a text looked at together.
SLICE = 1 << 20

KINDS = ("lower", "upper", "letter", "digit", "space", "line end", "stop", "mark", "symbol")
FEATURES = len(KINDS) ** 2 + 5


@cache
def character_kinds() -> np.ndarray:
    """The position in ``KINDS`` of every code point."""
    by_category = {"Ll": 0, "Lu": 1, "Lt": 1, "L": 2, "M": 2, "N": 3, "Z": 4, "C": 4, "P": 7, "S": 8}
    kinds = np.zeros(0x110000, np.uint8)
    for point in range(len(kinds)):
        category = unicodedata.category(chr(point))
        kinds[point] = by_category.get(category, by_category[category[0]])
    kinds[[*map(ord, ".!?,;:…。、")]] = 6
    kinds[ord("\n")] = 5
    return kinds


def text_features(text: str) -> np.ndarray:
    """Rates at which kinds of characters follow each other, and of repeated, distinct and long words; of the whole text."""
    follows, last = np.zeros(len(KINDS) ** 2), np.zeros(0, np.uint8)
    for start in range(0, len(text), SLICE):
        points = np.frombuffer(text[start:start + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = np.concatenate((last, character_kinds()[points]))
        follows += np.bincount(kinds[:-1].astype(np.int64) * len(KINDS) + kinds[1:], minlength=len(follows))
        last = kinds[-1:]
    words = text.split()
    ids = pd.factorize(np.array(words, object))[0]
    n = max(len(words), 1)
    pairs = ids[:-1] * n + ids[1:]
    return np.concatenate((np.sqrt(follows / max(follows.sum(), 1)),
                           [np.log1p(len(words)) / 10, len(text) / n / 50, (ids[1:] == ids[:-1]).sum() / n,
                            (ids.max(initial=0) + 1) / n ** 0.8, len(pd.unique(pairs)) / n]))


def fit_preferences(better: np.ndarray, worse: np.ndarray, penalty: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Weights under which each row of ``better`` scores above the same row of ``worse``: logistic loss, by Newton's method."""
    gaps = better - worse
    weights = np.zeros(gaps.shape[1])
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = gaps.T @ wrong - penalty * weights
        bend = (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        # Full steps may overshoot where nearly all pairs are right already.
        weights += step * min(1.0, 5 / max(np.abs(gaps @ step).max(initial=0), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class QualityModel:
    """Weights of the features and the score at the cut; texts above it are as many as there were preferred ones."""

    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut becomes ``CUT_SCORE``."""
        offset = np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.cut + offset, -500, 500)))


def train(features: np.ndarray, good: np.ndarray, pairs: int = TRAINING_PAIRS, seed: int = 5) -> QualityModel:
    """Learn from labelled rows: random good and bad texts are paired, then the cut is the score quantile at the share of bad ones.

    Without texts of both kinds there is no preference to learn and every text scores alike.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(features.shape[1]), 0.0)
    rng = np.random.default_rng(seed)
    better, worse = (rng.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    weights = fit_preferences(features[better], features[worse])
    ranked, bad = np.sort(features @ weights), int((~good).sum())
    return QualityModel(weights, float(ranked[bad - 1:bad + 1].mean()))


def _features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([text_features(t or "") for t in texts])


def quality_model(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Train on ``text, quality`` (1 good, 0 bad), on about ``max_texts`` different texts chosen by hash.

    Rows without text or label are not used, and copies of a text count once.
    Features are computed where the texts are; only these come to the driver.
    """
    rows = labelled.where("quality is not null")
    share = F.pmod(F.xxhash64("text"), F.lit(max(rows.count(), 1))) < max_texts
    found = (rows.where(F.col("text").isNotNull() & share)
             .select(F.xxhash64("text").alias("key"), "quality", F.pandas_udf(_features, "array<double>")("text").alias("features"))
             .dropDuplicates(["key", "quality"]).toPandas().sort_values(["key", "quality"]))
    return train(np.array([*found["features"]]).reshape(-1, FEATURES), found["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from the model's cut on).

    Columns of those names are replaced. Whole texts are read; a text that is
    null or has no words scores 0. An empty table gives an empty result.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t or "") for t in texts]).reshape(-1, FEATURES)
            yield pd.Series(np.where([bool(t and t.strip()) for t in texts], model.scores(features), 0.0))

    own = [c for c in docs.columns if c not in ("score", "predicted")]
    return (docs.select(*own, F.pandas_udf(score, "double")("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_preferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return (score_quality(docs, quality_model(docs.join(labels, "doc_id")))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
