"""Find passages of a benchmark in training texts, allowing for replaced words.

Each mask picks some of nine consecutive words and ignores the others, so its
hash still agrees where an ignored word was replaced. The masks' hashes of all
texts meet those of the benchmark; around every hit, the words are compared
one by one. Documents are read once and never shuffled; they are read once more
if the benchmark has passages too short for the masks, which are found whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import materialize
from eddy.sources.tables import read_table

# Positions, out of SPAN words, that each mask compares. Together these two
# find every 15-word passage in which any three words are replaced.
SPAN = 9
MASKS = ((0, 1, 5, 7, 8), (0, 1, 2, 4, 7))
# A leak is this many words, or the whole passage if shorter, of which this share agrees.
WINDOW_WORDS, MIN_AGREEMENT = 30, 0.8
# So is a quote of this many words in a row without any replaced.
QUOTE_WORDS = 13
# Texts are searched in stretches of this many words. A row with many hits is copied for each of them before any is compared, so
# a long text that quotes the benchmark again and again would fill the memory as one row.
STRETCH_WORDS = 500
# Benchmark hashes sent to every task at once, with the items' words (about 50 MB); a larger benchmark is searched for in parts.
MAX_BROADCAST_HASHES = 500_000


def split_words(text: Column) -> Column:
    """Lower-cased words as an array; empty for null."""
    white = " \t\n\x0b\x0c\r"
    trimmed = F.btrim(F.lower(text), F.lit(white))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def seed_hashes(words: Column) -> Column:
    """Hashes of every mask at every position: all positions of the first mask, then of the next."""
    starts = F.sequence(F.lit(0), F.size(words) - SPAN)

    def hashes(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + o) for o in mask]))

    return F.when(F.size(words) >= SPAN, F.concat(*[hashes(n, mask) for n, mask in enumerate(MASKS)]))


def _stretches(texts: DataFrame) -> DataFrame:
    """Overlapping stretches of ``words``, each with the place of its first word; every hit has all words it is compared by in one."""
    before, after, start = WINDOW_WORDS - SPAN, WINDOW_WORDS, F.col("start")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SPAN, F.lit(0)), F.lit(STRETCH_WORDS))
    return (texts.select("*", F.explode(starts).alias("start"))
            .withColumn("from", F.greatest(start - before, F.lit(0)))
            .withColumn("words", F.slice("words", F.col("from") + 1, start - F.col("from") + STRETCH_WORDS + after)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in ``docs`` (``doc_id, text``): one row per document text and item.

    Returns ``doc_id, text_key`` (hash of the text), ``item_id, position``
    (the first word in the text that lines up with the item's first; negative
    if the text starts inside the item) and ``agreement``, the largest share
    of agreeing words; it can be below ``MIN_AGREEMENT`` for a quote.
    ``benchmark`` holds ``item_id, text``. Words are compared in lower case.
    Items shorter than ``SPAN`` words are found where all their words agree,
    even if that is a single word. Null and empty ones are never found;
    repeated rows count once.
    """
    passages = benchmark.select("item_id", split_words(F.col("text")).alias("item_words")).distinct()
    items = (passages
             .select("item_id", "item_words", F.posexplode(seed_hashes(F.col("item_words"))).alias("item_seed", "seed")))
    items = items.withColumn("item_key", F.xxhash64("item_words"))
    index = materialize(items.select("item_id", "item_key", "item_seed", "seed"), "benchmark-hashes")
    texts = materialize(items.select(F.col("item_key").alias("text_of"), "item_words").distinct(), "benchmark-words")
    parts = max(1, -(-index.count() // MAX_BROADCAST_HASHES))
    # The hashes are a column of their own before they are exploded: exploding and joining then compile
    # to one loop over each stretch, which copies its words only for hits. The outer form keeps Spark from
    # filtering on the hashes first, which would compute them twice.
    hashed = (_stretches(docs.select("doc_id", F.xxhash64("text").alias("text_key"), split_words(F.col("text")).alias("words")))
              .select("doc_id", "text_key", "from", "words", seed_hashes(F.col("words")).alias("hashes"))
              .select("doc_id", "text_key", "from", "words", F.posexplode_outer("hashes").alias("doc_seed", "doc_hash")))
    found = None
    for part in range(parts):
        seeds, words = (df if parts == 1 else df.where(F.pmod(key, F.lit(parts)) == part)
                        for df, key in ((index, "item_key"), (texts, "text_of")))
        hits = hashed.join(F.broadcast(seeds), F.col("doc_hash") == F.col("seed"))
        hits = _compared(hits.join(F.broadcast(words), F.col("item_key") == F.col("text_of")))
        found = hits if found is None else found.union(hits)
    short = passages.where(F.size("item_words").between(1, SPAN - 1))
    lengths = sorted(r["n"] for r in short.select(F.size("item_words").alias("n")).distinct().collect())
    if lengths:
        found = found.union(_whole_items(docs, short, lengths))
    return (found.groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("is_leak", "agreement", "position")).alias("best"))
            .where("best.is_leak")
            .select("doc_id", "text_key", "item_id", "best.position", "best.agreement"))


def _whole_items(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Every place where all words of an item stand in a text; ``lengths`` are those of the items."""
    words = F.col("words")

    def runs(n: int) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.struct(i.alias("position"), F.xxhash64(F.slice(words, i + 1, n)).alias("run")))
        return F.when(F.size(words) >= n, hashes).otherwise(F.array().cast("array<struct<position: int, run: bigint>>"))

    placed = (docs.select("doc_id", "text", split_words(F.col("text")).alias("words"))
              .select("doc_id", F.xxhash64("text").alias("text_key"), "words", F.explode(F.concat(*map(runs, lengths))).alias("at")))
    return (placed.join(items, F.col("at.run") == F.xxhash64("item_words"))
            .where(F.slice("words", F.col("at.position") + 1, F.size("item_words")) == F.col("item_words"))
            .select("doc_id", "text_key", "item_id", "at.position", F.lit(1.0).alias("agreement"), F.lit(True).alias("is_leak")))


def _compared(hits: DataFrame) -> DataFrame:
    """The share of words that agree around each hit, and whether that or a quote from the hit on makes a leak."""
    position = lambda seed, words: F.col(seed) % (F.size(words) - SPAN + 1)
    length = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    first = F.greatest(F.lit(0), F.least(F.col("at") - F.lit((WINDOW_WORDS - SPAN) // 2), F.size("item_words") - length))
    in_text = lambda i: F.when(i + F.col("position") >= 0, F.get("words", i + F.col("position")))
    same = F.size(F.filter(F.sequence(first, first + length - 1), lambda i: F.get("item_words", i) == in_text(i)))
    # Every word of a quote but the last few starts a hit, so a quote is seen from its first word.
    quote = lambda words, start: F.slice(words, start + 1, QUOTE_WORDS)
    quoted = (F.size("item_words") - F.col("at") >= QUOTE_WORDS) & (quote("item_words", F.col("at")) == quote("words", F.col("at") + F.col("position")))
    return (hits.withColumn("at", position("item_seed", "item_words"))
            .withColumn("position", position("doc_seed", "words") - F.col("at"))
            .select("doc_id", "text_key", "item_id", "from", "position", (same / length).alias("agreement"), quoted.alias("quoted"))
            .select("doc_id", "text_key", "item_id", (F.col("from") + F.col("position")).alias("position"), "agreement", ((F.col("agreement") >= MIN_AGREEMENT) | F.col("quoted")).alias("is_leak")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("text_key")
