"""How far the word use of sources differs, within each language.

Texts are cut into terms by one byte translation that lowers ASCII letters and
blanks separators. Counts per language, source and term are summed in each
task before they are shuffled. A term's share in a group is smoothed and kept
as a whole number, so sums of differences are exact in any order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.ranking import top_n_per_group
from eddy.session import materialize
from eddy.sources.tables import read_table

# ASCII letters become lower case, other ASCII characters a space; the bytes of all other characters stay.
LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are parts of this number.
SCALE = 1_000_000_000
# Different terms a task holds before it passes their counts on.
HELD_TERMS = 500_000
# Terms of a language compared in one task, and shares laid out at a time.
TERMS_PER_TASK, CELLS = 5_000, 1_000_000

DISTANCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def terms(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and non-ASCII characters in UTF-8 text."""
    return text.translate(LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; every group also gives a row without a term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            n = len(found) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.binary()), pa.array([source] * n, pa.binary()), pa.array([None, *found], pa.binary()),
                 pa.array([0, *found.values()], pa.int64()),
                 pa.array([0, *map(documents[lang, source].__getitem__, found)], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
            found = Counter(terms(text))
            total, seen = counts[lang, source], documents[lang, source]
            for term, n in found.items():
                total[term] += n
            seen.update(found.keys())
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents`` of ``docs``; null text, lang and source read as empty.

    Each group has one more row with a null term, so groups without terms appear too.
    """
    as_bytes = [F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")]
    counts = docs.select(*as_bytes).mapInArrow(_count, "lang binary, source binary, term binary, n long, documents long")
    texts = [F.col(c).cast("string").alias(c) for c in ("lang", "source", "term")]
    return counts.groupBy(*texts).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term as a whole number; decimals keep the product exact."""
    return F.expr(f"1 + cast({SCALE} as decimal(38,0)) * ({n} + 2) div greatest({total} + 2 * terms_kept, 1)")


def _compare_sources(counted: pa.Table, groups: pa.Table) -> pa.Table:
    """Sums of differences between all sources of a language over some of its terms.

    Shares are laid out for a slice of terms at a time, so memory follows the
    pairs of sources, which the result holds, and not the terms.
    """
    groups = groups.sort_by("source")
    sources, unseen = groups["source"].to_pylist(), groups["unseen"].to_numpy()
    number = {s: i for i, s in enumerate(sources)}
    source = np.array([number[s] for s in counted["source"].to_pylist()], np.int64)
    term = counted["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    source, term, share = source[order], term[order], counted["p"].to_numpy()[order]
    sums, step = np.zeros((len(sources), len(sources)), np.int64), max(1, CELLS // len(sources))
    for first in range(0, int(term.max(initial=-1)) + 1, step):
        here = slice(*np.searchsorted(term, (first, first + step)))
        shares = np.repeat(unseen[:, None], int(term[here][-1]) + 1 - first, axis=1)
        shares[source[here], term[here] - first] = share[here]
        for i in range(len(sources)):
            gap = shares[i + 1:] - shares[i]
            sums[i, i + 1:] += (gap * gap // (shares[i + 1:] + shares[i])).sum(axis=1)
    left, right = np.triu_indices(len(sources), 1)
    return pa.table([pa.array([groups["lang"][0].as_py()] * len(left), pa.string()), pa.array([sources[i] for i in left], pa.string()),
                     pa.array([sources[i] for i in right], pa.string()), sums[left, right]], schema=DISTANCES)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Compares the terms found in at least ``min_documents`` documents of a
    language. Part ``pair`` gives every other source of the language with the
    sum of differences over all those terms; part ``term`` gives the
    ``top_terms`` terms that the source uses more than the language does.
    Result: lang, source, part, item, value, rank (from 1 by falling value,
    ties by item). Only ``text``, ``lang`` and ``source`` are read, null as
    empty; repeated rows count each time. An empty table gives no rows, and a
    language without such terms has all pairs at distance 0.
    """
    counts = materialize(term_counts(docs), "term-counts")
    kept = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).drop("documents"))
    used = materialize(counts.join(kept, ["lang", "term"]).drop("documents"), "kept-term-counts")
    langs = used.groupBy("lang").agg(F.count_distinct("term").alias("terms_kept"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
                         .join(langs, "lang", "left").na.fill(0), "source-groups")
    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))

    # The sources of a language meet each part of its terms.
    parts = F.greatest(F.ceil(F.col("terms_kept") / TERMS_PER_TASK), F.lit(1)).cast("long")
    in_parts = (groups.withColumn("unseen", _share("0L", "total"))
                .select("lang", "source", "unseen", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")))
    counted = shares.select("lang", F.pmod(F.xxhash64("term"), parts).alias("part"), "term", "source", "p")
    halves = (counted.groupBy("lang", "part").cogroup(in_parts.groupBy("lang", "part"))
              .applyInArrow(_compare_sources, "lang string, source string, item string, value long"))
    sums = halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    by_distance = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_distance).cast("int"))

    typical = shares.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
    apart = top_n_per_group(typical.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")),
                            ["lang", "source"], "item", "value", top_terms)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(apart.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of the documents, and the terms that set each apart."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
