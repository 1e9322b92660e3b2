"""Quality rules as a ledger: measure and judge each text once, then apply any policy to the stored bits.

Every rule that a text fails sets one bit. A policy is a set of rules that
each reject on their own and a number of other failures it tolerates; applying
one, or finding what a rule costs, needs the bits alone and no text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
            "n_upper", "n_letters", "longest_run")

# Failures by bit, from 0. Each is SQL over the measurements and true for a failure.
RULES = {
    "too_short": "n_words < 50",
    "repeats_itself": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "few_distinct_words": "n_words > 50 and 20 * n_distinct_words < least(n_words, 1000)",
    "upper_case": "2 * n_upper > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "stuttering": "longest_run > 4",
}


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any of ``fatal``, or more than ``tolerated`` of the other rules."""

    fatal: tuple[str, ...]
    tolerated: int


POLICIES = {
    1: Policy(("too_short", "repeats_itself"), len(RULES)),
    2: Policy(("too_short", "repeats_itself", "symbols", "upper_case", "stuttering", "few_letters"), 1),
}

# The white space of ``eddy.llm.words``, as Arrow splits by it too.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

_ascii = bytes(range(128))
_letters = re.compile(r"[^\W\d_]+").findall


def _count(text: bytes, characters: str) -> int:
    """How many of the ASCII ``characters`` are in a UTF-8 text."""
    return len(text) - len(text.translate(None, characters.encode()))


def _repeated(ids: np.ndarray, n_distinct: int) -> int:
    """Words that are part of a run of three words found more than once; ``ids`` numbers the distinct words from 0."""
    pairs = ids[:-1] * n_distinct + ids[1:]
    if n_distinct ** 3 >= 2 ** 63:
        # Numbered first, so that the number of a triple fits.
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[:-1] * n_distinct + ids[2:]
    order = np.argsort(triples)
    ordered = triples[order]
    twice = np.flatnonzero(ordered[1:] == ordered[:-1])
    covered = np.zeros(len(ids), bool)
    for starts in (order[twice], order[twice + 1]):
        for k in range(3):
            covered[starts + k] = True
    return int(np.count_nonzero(covered))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; one that is null or white space has no words, lines or letters."""
    used = (text or "").strip(SPACES)
    if not used:
        return (0,) * len(MEASURES)
    words = pc.ascii_split_whitespace(pa.array([used], pa.large_string())).values.dictionary_encode()
    ids, n_distinct = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    bounds = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1], [True])))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    encoded = used.encode()
    # ASCII letters are counted in bulk; only other characters need the tables of Unicode.
    others = "".join(_letters(encoded.translate(None, _ascii).decode()))
    n_upper = _count(encoded, string.ascii_uppercase)
    return (len(ids), len(used) - _count(encoded, SPACES), _count(encoded, SYMBOLS), len(lines) - len(set(lines)),
            _repeated(ids, n_distinct) if len(ids) >= 3 else 0, len(lines), n_distinct, n_upper + sum(map(str.isupper, others)),
            n_upper + _count(encoded, string.ascii_lowercase) + len(others), int(np.diff(bounds).max()))


def _measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES, dtype="int64")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with every measurement and ``failures``, a bit per failed rule in the order of ``RULES``.

    Columns of those names are replaced. A null or empty text fails as too
    short. Texts are measured whole, one at a time.
    """
    measure = F.pandas_udf(_measure, ", ".join(f"{m} long" for m in MEASURES))
    own = [c for c in docs.columns if c not in (*MEASURES, "failures", "measured__")]
    measured = docs.select(*own, measure("text").alias("measured__")).select(*own, "measured__.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def rule_mask(names) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in names)


def passes(failures: Column, policy: Policy, without: str | None = None) -> Column:
    """Whether ledger bits pass ``policy``, optionally as if the rule ``without`` did not exist."""
    ignored = 0 if without is None else rule_mask((without,))
    fatal = rule_mask(policy.fatal) & ~ignored
    others = rule_mask(RULES) & ~fatal & ~ignored
    return ((failures.bitwiseAND(F.lit(fatal)) == 0)
            & (F.bit_count(failures.bitwiseAND(F.lit(others))) <= policy.tolerated))


def ablations(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per rule: texts that fail it, and texts that the policy would keep if only that rule were dropped."""
    policy, failures = POLICIES[version], F.col("failures")
    # Few distinct sets of failures exist, so texts are counted per set first.
    sets = ledger.groupBy("failures").agg(F.count("*").alias("texts"))
    rows = [F.struct(F.lit(name).alias("rule"),
                     F.sum(F.when(failures.bitwiseAND(F.lit(1 << i)) != 0, F.col("texts")).otherwise(0)).alias("failed"),
                     F.sum(F.when(passes(failures, policy, name) & ~passes(failures, policy), F.col("texts")).otherwise(0)).alias("regained"))
            for i, name in enumerate(RULES)]
    return sets.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the newest policy for every document."""
    base_failed = F.col("failures").bitwiseAND(F.lit(rule_mask(("too_short", "repeats_itself")))) != 0
    return (rule_ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), passes(F.col("failures"), POLICIES[max(POLICIES)]).alias("kept"), "failures"))
