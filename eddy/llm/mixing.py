"""Mix sources to target weights by cutting a random order of each source at an exact word budget.

Every row gets a hash-random key, so sorting a source by key shuffles it the
same way in every run. The keys are cut into equal ranges; word totals per
range give prefix sums over a source without sorting it, and only the range
that holds the cut is sorted row by row. The cut then is a key, and each row
decides on its own which side it is on, so no text is ever shuffled and a
source holding a third of all rows costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.words import word_count
from eddy.session import materialize
from eddy.sources.tables import read_table

# Ranges a source's keys are cut into; one range is sorted in one task.
RANGE_BITS = 12
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word targets of sources from their sizes (``source, source_size``).

    Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3, ... and
    share the total of all sizes by weight. No target exceeds ``max_repeats``
    times its source's size; what a capped source cannot take is shared among
    the others by weight again. With caps sorted by cap over weight, the share
    per unit of weight is the largest value that any prefix of capped sources
    leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighted = (sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
                .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
                .withColumn("ratio", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    per_weight = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                  / F.sum("weight").over(onwards))
    return (weighted.withColumn("per_weight", per_weight)
            .withColumn("per_weight", F.max("per_weight").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.col("per_weight")).alias("target")))


def source_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's random order is cut: one row per source.

    ``keyed`` holds ``source, key, size``. A source is taken ``epochs`` whole
    times and, once more, up to the row with key ``cut_key``, of which
    ``cut_words`` words are taken. A null ``cut_key`` means whole epochs only.
    """
    in_range = F.shiftrightunsigned("key", 64 - RANGE_BITS)
    budgets = targets.select(
        "source", "source_size", "target",
        F.coalesce(F.floor(F.floor("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("epochs"))
    budgets = budgets.withColumn("rest", (F.floor("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("source", in_range.alias("key_range")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    same_source = lambda left, right: left["source"].eqNullSafe(right["source"])
    cut_range = (budgets.join(ranges, same_source(budgets, ranges))
                 .where((F.col("rest") > F.col("before")) & (F.col("rest") <= F.col("before") + F.col("words")))
                 .select(budgets["source"].alias("cut_source"), "key_range",
                         (F.col("rest") - F.col("before")).alias("left")))
    up_to = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = (keyed.join(cut_range, keyed["source"].eqNullSafe(F.col("cut_source")) & (in_range == F.col("key_range")))
              .groupBy("source", "key", "left").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
              .where((F.col("left") > F.col("before")) & (F.col("left") <= F.col("before") + F.col("words")))
              .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
                      F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("cut_words")))
    return (budgets.join(inside, budgets["source"].eqNullSafe(inside["cut_source"]), "left")
            .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"))


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 11) -> DataFrame:
    """``docs`` with ``size, source_size, target, taken``: how many of its words each row gives to the mix.

    ``size`` counts the words of ``text`` (null: 0); ``taken`` counts repeats,
    so a row may give up to ``max_repeats`` times its size. Columns of those
    names in ``docs`` are replaced; all others are kept. A null source is a
    source of its own. Repeated rows share one key and are cut alike. An empty
    table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    own = [F.col(c) for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    sized = docs.select(*own, word_count(F.col("text")).alias("size"))
    keyed = materialize(sized.select("source", key.alias("key"), "size"), "mix-keys")
    targets = source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats)
    cuts = materialize(source_cuts(keyed, targets), "mix-cuts")
    cuts = cuts.select(*[F.col(c).alias(f"mix_cut__{c}") for c in cuts.columns])
    cut = lambda name: F.col(f"mix_cut__{name}")
    # Shifting both keys by the sign bit would not matter: ranges are unsigned, so compare as unsigned.
    unsigned = lambda k: F.struct(F.shiftrightunsigned(k, 1), k.bitwiseAND(F.lit(1)))
    extra = (F.when(cut("cut_key").isNull(), F.lit(0))
             .when(key == cut("cut_key"), F.least(cut("cut_words"), F.col("size")))
             .when(unsigned(key) < unsigned(cut("cut_key")), F.col("size")).otherwise(F.lit(0)))
    return (sized.join(cuts, sized["source"].eqNullSafe(cut("source")), "left")
            .select(*sized.columns, cut("source_size").alias("source_size"), cut("target").alias("target"),
                    (cut("epochs") * F.col("size") + extra).cast("long").alias("taken")))


def mixed_rows(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 11) -> DataFrame:
    """The mix itself: every row of ``docs`` once per epoch that uses it, with its ``epoch`` from 1.

    A row that is cut keeps its first words, with the white space between
    them. Rows the mix does not use, and rows without words, are left out.
    """
    mixed = mix_sources(docs, max_repeats, seed).where("taken > 0")
    epochs = mixed.withColumn("epoch", F.explode(F.expr("sequence(1L, cast(ceil(taken / size) as bigint))")))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    # Splitting before the white space that follows a word keeps every character.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), ""))
    return epochs.withColumn("text", text)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words every document gives to a mix with weights 1, 2, 3 repeating over the sources."""
    return (mix_sources(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))
