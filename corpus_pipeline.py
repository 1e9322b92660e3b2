"""Turn raw documents into a training mix: five stages, each written as a table before the next one reads it.

Every stage works on all rows that the one before kept. The first four return
the columns of ``documents``; the last returns the rows of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.decontamination import find_leaks
from eddy.llm.language import UNDETERMINED, language_column, language_model, training_rows
from eddy.llm.mixing import mixed_rows
from eddy.llm.personal_data import redact, train_tagger
from eddy.llm.similarity import first_of_each_class
from eddy.session import materialize
from eddy.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters; set ``lang`` where it is missing.

    The score does not count: close languages, such as ``en`` and ``en-GB``, share it.
    """
    found = docs.withColumn("language__", language_column(spark, language_model(training_rows(docs))))
    return (found.where(F.col("language__.lang_pred") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "language__.lang_pred")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id, once."""
    return first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    The few keys of leaking texts are written first, so Spark knows their size and need not shuffle all texts to meet them.
    """
    leaks = materialize(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("text_key").alias("leak__")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64("text") == F.col("leak__"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    return redact(docs, train_tagger(docs)).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of the mix, one per document and epoch."""
    return mixed_rows(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
