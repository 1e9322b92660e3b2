"""Heavy hitters of status words: stop-word removal, a Bloom filter and Count-Min sketches.

Status texts are split on runs of whitespace; each token keeps only
[a-zA-Z0-9] and is lower-cased. The sketch counts tokens of at least three
characters that are not on the normalised stop list. All sketch jobs share
one parameter set: depth 150, width 100, seed 100 (error at most 2% of the
total, with nominal confidence 1 - 2^-150).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import normalize, split_whitespace
from eddy.operators import bloom, sketches
from eddy.operators.requests import request_pieces, requests_for
from eddy.plans.statuses import statuses
from eddy.session import materialize
from eddy.sources.stop_words import clean_stop_words
from eddy.sources.tables import read_table

STATUS_SKETCH = sketches.CountMinSpec(depth=150, width=100, seed=100)
STOP_WORD_BLOOM = bloom.BloomSpec(bits=100_000, hashes=2, seed=17)
MIN_WORD_LENGTH = 3
TOP_K = 10


def stop_word_list_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop-word file as distinct normalised words."""
    return clean_stop_words(read_table(spark, base_dir, "stop_words"))


def status_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace token of the distinct statuses: status_id, partition, position, word (normalised)."""
    s = statuses(spark, base_dir)
    toks = s.select("status_id", "partition", F.posexplode(split_whitespace(F.col("text"))).alias("position", "token"))
    return toks.select("status_id", "partition", F.col("position").cast("int"), normalize("token").alias("word"))


def sketch_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of at least three characters that are not stop words.

    The stop list is small and Spark broadcasts it when its size estimate
    allows; otherwise the anti join shuffles both sides.
    """
    toks = status_tokens(spark, base_dir).where(F.length("word") >= MIN_WORD_LENGTH)
    return toks.join(stop_word_list_load(spark, base_dir), "word", "left_anti")


def stop_word_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept status tokens: status_id, position among whitespace tokens, word."""
    return sketch_items(spark, base_dir).select("status_id", "position", "word")


def bloom_filter_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct status word with ``maybe_stop`` from a Bloom filter of the stop list."""
    filt = bloom.build(stop_word_list_load(spark, base_dir), "word", STOP_WORD_BLOOM)
    words = status_tokens(spark, base_dir).where(F.col("word") != "").select("word").distinct()
    return bloom.might_contain(words, "word", filt, STOP_WORD_BLOOM, out="maybe_stop")


def item_counts(spark: SparkSession, base_dir: str, by_parity: bool = False) -> DataFrame:
    """Exact count per sketch item word (and per partition parity of the status), written once per job.

    The sketch build and the candidate list both start from these counts, so
    the feed is parsed and tokenised once however many parts of a job use it.
    """
    items = sketch_items(spark, base_dir)
    keys = [(F.pmod(F.col("partition"), F.lit(2)) == 0).alias("even")] if by_parity else []
    counts = items.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("true_count"))
    return materialize(counts, "sketch_item_counts")


def _sketch_of(counts: DataFrame) -> DataFrame:
    return sketches.build(counts, "word", STATUS_SKETCH, weight_col="true_count")


def status_sketch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Count-Min cell table of the sketch items."""
    return sketches.build(sketch_items(spark, base_dir), "word", STATUS_SKETCH)


def cms_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the status word sketch: row, bucket, count (zeros included)."""
    return status_sketch(spark, base_dir)


def cms_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 'get_count' request and piece of its args: the normalised word and its estimate."""
    reqs = requests_for(read_table(spark, base_dir, "rpc_requests"), "get_count")
    pieces = request_pieces(reqs, split_whitespace(F.col("args")))
    probes = pieces.select("request_id", F.col("position").cast("int"), normalize("piece").alias("word"))
    est = sketches.estimate(probes, "word", status_sketch(spark, base_dir), STATUS_SKETCH)
    return est.select("request_id", "position", "word", F.col("estimate").cast("long"))


def heavy_hitter_words(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` status words with the highest sketch estimates: rank, word, estimate."""
    counts = item_counts(spark, base_dir)
    return sketches.top_k(counts, "word", _sketch_of(counts), STATUS_SKETCH, k)


def cms_top_k(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Each 'get_topk' request answered with the current top ``k``: request_id, rank, word, estimate.

    The top ``k`` is computed once and reaches the requests as one small
    array (a scalar subquery), so no request is paired with anything else.
    """
    top = heavy_hitter_words(spark, base_dir, k)
    answer = top.agg(F.sort_array(F.collect_list(F.struct("rank", "word", "estimate"))).alias("a")).scalar()
    reqs = requests_for(read_table(spark, base_dir, "rpc_requests"), "get_topk")
    return reqs.select("request_id", F.inline(answer))


def cms_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sketches of statuses first seen on even and on odd partitions, merged cell by cell."""
    counts = item_counts(spark, base_dir, by_parity=True)
    a = _sketch_of(counts.where(F.col("even")))
    b = _sketch_of(counts.where(~F.col("even")))
    merged, _ = sketches.merge([(a, STATUS_SKETCH), (b, STATUS_SKETCH)])
    return merged


def save_merged_sketch(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the merged sketch, with its parameters, as a Parquet table."""
    sketches.save(cms_merge(spark, base_dir), STATUS_SKETCH, path)


def cms_error_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the sketch's width, depth, eps, confidence, total and error bound."""
    return sketches.error_bounds(status_sketch(spark, base_dir), STATUS_SKETCH)


def sketch_accuracy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct item word: exact count, estimate, their difference and whether it is within eps * N."""
    counts = item_counts(spark, base_dir)
    cells = _sketch_of(counts)
    est = sketches.estimate(counts, "word", cells, STATUS_SKETCH)
    n = sketches.total(cells).scalar()
    error = (F.col("estimate") - F.col("true_count")).cast("long")
    return est.select("word", "true_count", F.col("estimate").cast("long"), error.alias("error"),
                      (error <= F.lit(STATUS_SKETCH.eps) * n).alias("within"))
