"""Bloom filters kept as tables of 64-bit words.

Hash function ``i`` sets one bit in its own array of ``bits`` bits: bit
``xxhash64(seed, i, item) mod bits``. The filter is stored as rows
``(hash_no, word_no, bits)`` with the set bits of each 64-bit word OR-ed
together, so it holds at most ``hashes x ceil(bits / 64)`` rows whatever the
number of members. Probing ships that bounded table to every task as one
array and tests bits inside a projection: no shuffle on the probed side.
A member is never reported absent; a non-member is reported present with a
small probability that grows with members per bit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest filter (in 64-bit words over all hash functions) shipped whole to tasks: 8 MB.
MAX_INLINE_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomSpec:
    """Bits per array, number of hash functions (one array each) and seed."""

    bits: int = 100_000
    hashes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits < 1 or self.hashes < 1:
            raise ValueError("a Bloom filter needs bits >= 1 and hashes >= 1")

    @property
    def words_per_array(self) -> int:
        return (self.bits + 63) // 64

    @property
    def words(self) -> int:
        return self.hashes * self.words_per_array


def _shift(direction: str, value: Column, bits: Column) -> Column:
    """Shift a long by a per-row number of bits."""
    return F.call_function(direction, value, bits.cast("int"))


def bit_position(item: Column, hash_no, spec: BloomSpec) -> Column:
    """Bit of ``item`` in the array of hash function ``hash_no``."""
    h = hash_no if isinstance(hash_no, Column) else F.lit(hash_no)
    return F.pmod(F.xxhash64(F.lit(spec.seed), h, item), F.lit(spec.bits))


def build(members: DataFrame, item_col: str, spec: BloomSpec) -> DataFrame:
    """The filter of the non-null members: hash_no, word_no, bits (every word, zeros included)."""
    m = members.select(F.col(item_col).alias("_item")).where(F.col("_item").isNotNull())
    hashes = F.explode(F.sequence(F.lit(0), F.lit(spec.hashes - 1))).alias("hash_no")
    pos = m.select(hashes, "_item").select("hash_no", bit_position(F.col("_item"), F.col("hash_no"), spec).alias("p"))
    set_words = (pos.groupBy("hash_no", (F.col("p") / 64).cast("long").alias("word_no"))
                 .agg(F.bit_or(_shift("shiftleft", F.lit(1).cast("long"), F.col("p") % 64)).alias("bits")))
    grid = members.sparkSession.range(0, spec.words, 1, 1).select(
        (F.col("id") / spec.words_per_array).cast("int").alias("hash_no"),
        (F.col("id") % spec.words_per_array).alias("word_no"))
    return (grid.join(set_words, ["hash_no", "word_no"], "left")
            .select("hash_no", "word_no", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))


def might_contain(df: DataFrame, item_col: str, filt: DataFrame, spec: BloomSpec,
                  out: str = "maybe_member") -> DataFrame:
    """Add ``out``: true when every hash function finds its bit set (null for a null item)."""
    item = F.col(item_col)
    if spec.words > MAX_INLINE_WORDS:
        return _might_contain_by_join(df, item_col, filt, spec, out)
    words = filt.agg(F.transform(F.sort_array(F.collect_list(F.struct("hash_no", "word_no", "bits"))),
                                 lambda s: s["bits"]).alias("_a")).scalar()

    def bit_set(h: Column) -> Column:
        p = bit_position(item, h, spec)
        word = F.element_at(F.col("_bloom"), h * F.lit(spec.words_per_array) + (p / 64).cast("int") + F.lit(1))
        return _shift("shiftright", word, p % 64).bitwiseAND(F.lit(1)) == F.lit(1)

    test = F.forall(F.sequence(F.lit(0), F.lit(spec.hashes - 1)), bit_set)
    return (df.withColumn("_bloom", words)
            .withColumn(out, F.when(item.isNotNull(), test))
            .drop("_bloom"))


def _might_contain_by_join(df: DataFrame, item_col: str, filt: DataFrame, spec: BloomSpec, out: str) -> DataFrame:
    """The same test for a filter too large to ship whole: distinct items join the words they need."""
    items = df.select(F.col(item_col).alias("_item")).where(F.col("_item").isNotNull()).distinct()
    probes = (items.select("_item", F.explode(F.sequence(F.lit(0), F.lit(spec.hashes - 1))).alias("hash_no"))
              .withColumn("_p", bit_position(F.col("_item"), F.col("hash_no"), spec))
              .withColumn("word_no", (F.col("_p") / 64).cast("long")))
    hits = (probes.join(filt, ["hash_no", "word_no"], "left")
            .withColumn("_set", _shift("shiftright", F.coalesce("bits", F.lit(0).cast("long")), F.col("_p") % 64)
                        .bitwiseAND(F.lit(1)) == F.lit(1))
            .groupBy("_item").agg(F.bool_and("_set").alias(out)))
    return df.join(hits, F.col(item_col) == F.col("_item"), "left").drop("_item")
