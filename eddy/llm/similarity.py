"""Join near-identical texts on the Jaccard similarity of their word shingles.

Texts whose MinHash values agree in one of many bands fall into one candidate
group. Inside a group, pairs are compared value by value: after each step, a
pair is dropped if the posterior probability that its similarity reaches the
threshold is negligible. The remaining pairs are verified exactly. Groups are
compared block by block, and pairs are only counted, never written, so a group
of thousands of copies needs neither one large task nor a row per pair. A text
goes only to blocks that hold another text of one of its bands, so long chains
of loosely related texts are not compared all against all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.shingles import hash_shingles, minhash
from eddy.operators.components import connected_components
from eddy.session import materialize
from eddy.sources.tables import read_table

THRESHOLD = 0.8
# 25 bands of 5 values: a pair at the threshold shares no band once in 20,000 times.
BANDS, BAND_VALUES = 25, 5
STEP_VALUES = 25
TOLERANCE = 1e-6
# Texts and characters that one side of a comparison holds, on average.
BLOCK_TEXTS, BLOCK_CHARS = 1000, 4_000_000


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Equal values out of ``compared`` below which a pair is dropped.

    With a uniform prior, the similarity has a beta posterior; its chance to
    reach the threshold given m matches is that of at most m successes in
    ``compared + 1`` trials at the threshold.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * threshold**m * (1 - threshold)**(compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def _band_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """MinHash bands of texts; texts without words have none."""
    for batch in batches:
        done = 0
        for hashes, starts in hash_shingles(batch["text"]):
            values = minhash(hashes, starts, BANDS * BAND_VALUES).astype(np.uint64)
            keys = np.zeros((len(values), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_VALUES):
                keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND_VALUES]
            keys = (keys ^ (keys >> np.uint64(32))).view(np.int64)
            rows = batch.iloc[done:done + len(values)]
            done += len(values)
            some = np.diff(starts) > 0
            yield pd.DataFrame({"doc_id": rows["doc_id"][some], "text_key": rows["text_key"][some],
                                "chars": rows["chars"][some], "bands": list(keys[some])})


def _similar(left: pd.DataFrame, right: pd.DataFrame | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar pairs within ``left``, or between it and ``right``; right positions follow the left ones."""
    texts = pd.concat([left, right])["text"] if right is not None else left["text"]
    sets, values = [], []
    for hashes, starts in hash_shingles(texts):
        values.append(minhash(hashes, starts, BANDS * BAND_VALUES))
        sets += [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    signed, sizes = np.concatenate(values), np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    marked = np.zeros(int(numbers.max(initial=0)) + 1, bool)
    for i in range(len(left)):
        others = np.arange(i + 1 if right is None else len(left), len(texts))
        # The sizes alone bound the similarity.
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
        matches = np.zeros(len(others), np.int64)
        for step in range(0, signed.shape[1], STEP_VALUES):
            upto = step + STEP_VALUES
            matches += (signed[others, step:upto] == signed[i, step:upto]).sum(axis=1)
            likely = matches >= least_matches(upto, threshold, TOLERANCE)
            others, matches = others[likely], matches[likely]
        if not len(others):
            continue
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[numbers[starts[j]:starts[j + 1]]]) for j in others])
        marked[own] = False
        others = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        found.append((np.full(len(others), i), others))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _compare_blocks(threshold: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of each text within one pair of blocks, and one link to a smaller text for every linked text."""
        first, second = int(block["low"].iloc[0]), int(block["high"].iloc[0])
        left = block[block["block"] == first]
        right = block[block["block"] == second] if second != first else None
        keys = (left if right is None else pd.concat([left, right]))["text_key"].to_numpy()
        a, b = _similar(left, right, threshold)
        links = np.bincount(a, minlength=len(keys)) + np.bincount(b, minlength=len(keys))
        root = np.arange(len(keys))
        while len(a):  # spread the smallest position along the links until nothing changes
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
            if (root == before).all():
                break
        linked = links > 0
        return pd.DataFrame({"text_key": keys[linked], "links": links[linked], "root": keys[root[linked]]})

    return compare


def meetings(banded: DataFrame, members: DataFrame) -> DataFrame:
    """The blocks in which each text meets another text of one of its bands: text_key, component, block, others.

    ``banded`` has a row per text and band (``text_key, band``), ``members``
    one per text (``member, component, block``).
    """
    placed = banded.join(members, F.col("text_key") == F.col("member")).select("text_key", "band", "component", "block")
    held = placed.groupBy(F.col("band").alias("held_band"), F.col("block").alias("other")).agg(F.count("*").alias("texts"))
    return (placed.join(held, F.col("band") == F.col("held_band"))
            .where((F.col("block") != F.col("other")) | (F.col("texts") > 1))
            .groupBy("text_key", "component", "block").agg(F.collect_set("other").alias("others")))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): its class of near copies and its number of links.

    Returns ``doc_id, text_key`` (hash of the text), ``class_id`` (smallest
    doc_id of the class; a class is what chains of links connect),
    ``class_key`` (text key of that document), ``n_links``
    (different texts at or above ``threshold``) and ``n_copies`` (rows with
    this very text, itself included). Similarity is the Jaccard index of the
    sets of five-word shingles; a text with fewer words is one shingle. Texts
    that are null or have no words are in a class of their own, without text
    key, links or copies. Rows may repeat and ids may be null. Two different
    texts share a 64-bit key by chance about once in 10^19 pairs.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    signed = materialize(keyed.select("*", F.char_length("text").alias("chars")).mapInPandas(
        _band_keys, "doc_id long, text_key long, chars long, bands array<long>"), "text-bands")
    bands = signed.select("text_key", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("text_key").alias("leader"), F.max("text_key").alias("last"))
              .where("leader <> last").select(F.col("band").alias("shared_band"), "leader"))
    banded = materialize(bands.join(shared, F.col("band") == F.col("shared_band")).select("text_key", "band", "leader").distinct(), "shared-bands")
    groups = materialize(connected_components(banded.select("text_key", "leader")), "candidates")

    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.max("chars").alias("chars"))
    texts = materialize(texts, "texts")
    grouped = texts.join(groups, F.col("text_key") == F.col("node")).select("text_key", "chars", "component")
    sizes = grouped.groupBy(F.col("component").alias("sized")).agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    members = (grouped.join(sizes, F.col("component") == F.col("sized"))
               .select(F.col("text_key").alias("member"), "component",
                       F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("blocks")).cast("int").alias("block")))
    met = meetings(banded, members).withColumnRenamed("text_key", "met_key")
    # Copies of a text are reduced to one before the shuffle.
    blocks = (keyed.join(met, F.col("text_key") == F.col("met_key"))
              .groupBy("text_key", "component", "block").agg(F.first("text").alias("text"), F.first("others").alias("others"))
              .withColumn("other", F.explode("others"))
              .select("text_key", "component", "block", "text", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = materialize(blocks.groupBy("component", "low", "high").applyInPandas(
        _compare_blocks(threshold), "text_key long, links long, root long"), "links")

    classes = connected_components(found.select("text_key", "root"))
    links = found.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    placed = (texts.join(links, "text_key", "left").join(classes, F.col("text_key") == F.col("node"), "left")
              .select("text_key", "first_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component", "text_key").alias("component")))
    first = F.min(F.struct(F.col("first_id").isNull(), F.col("first_id").alias("id"), F.col("text_key").alias("key")))
    named = placed.groupBy(F.col("component").alias("class")).agg(first.alias("first"))
    placed = (placed.join(named, F.col("component") == F.col("class"))
              .select(F.col("text_key").alias("placed_key"), F.col("first.id").alias("class_id"), F.col("first.key").alias("class_key"),
                      "n_links", "n_copies"))
    return (keyed.select("doc_id", "text_key").join(placed, F.col("text_key") == F.col("placed_key"), "left")
            .select("doc_id", F.col("placed_key").alias("text_key"), F.coalesce("class_id", "doc_id").alias("class_id"), "class_key",
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def first_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document with the smallest id, once.

    Of a class without any id, one row stays. Rows without words are dropped.
    """
    firsts = (near_duplicates(docs, threshold).where("class_key is not null")
              .select(F.col("class_id").alias("first__id"), F.col("class_key").alias("first__key")).distinct())
    # No row of the kept text has a smaller id. An inequality keeps the id out of the shuffle's key,
    # so that repeated rows are found without a second shuffle.
    kept = docs.select("*", F.xxhash64("text").alias("kept__")).join(
        firsts, (F.col("kept__") == F.col("first__key")) & (F.col("first__id").isNull() | (F.col("doc_id") <= F.col("first__id"))), "left_semi")
    return kept.dropDuplicates(["kept__"]).drop("kept__")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
