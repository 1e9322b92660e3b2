"""Language identification with piece probabilities, summed over every way to cut a word into pieces.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all its segmentations (forward
algorithm), so a text is scored without choosing one. The piece probabilities
are learned by expectation maximisation from word counts of labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ranking import top_n_per_group
from eddy.sources.tables import read_table

UNDETERMINED = "und"
# Labelled texts per language that training reads, on average, and word types it keeps of each language.
TRAINING_TEXTS, TRAINING_WORDS = 1500, 10_000
# Longer words are scored in parts of this length, which keeps the sums within floating point.
PART_LENGTH = 24
# Scores that a worker keeps: one for each word and language.
MEMORY_SCORES = 2_000_000
# Sums held at a time while words are scored: one for each word, length and language.
HELD_SUMS = 4_000_000
WORD_START = "▁"

_word_characters = re.compile(rf"[^\W\d_]{{1,{PART_LENGTH}}}").findall


def letter_words(text: str) -> list[str]:
    """Lower-cased words of letters, long ones in parts."""
    words = _word_characters(text.lower())
    if words and not "".join(words).isalpha():
        # Number signs such as ² and Ⅷ count as word characters though they are neither letters nor digits.
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


def vocabulary_pieces(path: str) -> list[str]:
    """Lower-cased pieces of letters of a sentencepiece model; a leading ``▁`` marks a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted({WORD_START} | {p for p in pieces if p.removeprefix(WORD_START).isalpha()})


class PieceTrie:
    """The vocabulary as a tree of letters in sorted arrays, so that many words are looked up at once."""

    def __init__(self, pieces: list[str]):
        nodes, steps, self.size = {"": 0}, {}, len(pieces)
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                node = nodes.setdefault(piece[:end], len(nodes))
                steps[nodes[piece[:end - 1]] << 21 | ord(piece[end - 1])] = node
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[s] for s in sorted(steps)], np.int64)
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def find(self, letters: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length, where in ``letters`` pieces begin and which; ``room`` is how many letters each position may use."""
        at, node, length = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0
        while len(at) and len(self.steps):
            wanted = node << 21 | letters[at + length]
            place = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[place] == wanted
            at, node, length = at[known], self.nodes[place[known]], length + 1
            whole = self.piece[node] >= 0
            yield length, at[whole], self.piece[node[whole]]
            more = room[at] > length
            at, node = at[more], node[more]


class Lattice:
    """Every vocabulary piece found in a list of words, ordered by where it ends."""

    def __init__(self, words: list[str], trie: PieceTrie):
        """The number after the last piece stands for a letter that is no piece."""
        self.last = np.array([len(w) + 1 for w in words], np.int64)
        letters = np.frombuffer("".join(WORD_START + w for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), self.last)
        start = np.arange(len(letters)) - np.repeat(np.cumsum(self.last) - self.last, self.last)
        unknown = np.ones(len(letters), bool)
        found = []
        for length, at, piece in trie.find(letters, self.last[word] - start):
            if length == 1:
                unknown[at] = False
            found.append((start[at] + length, word[at], start[at], piece))
        at = np.flatnonzero(unknown)
        found.append((start[at] + 1, word[at], start[at], np.full(len(at), trie.size)))
        end, word, start, piece = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((word, end))
        self.end, self.word, self.start, self.piece = end[order], word[order], start[order], piece[order]
        self.size, self.length = len(words), int(self.end.max(initial=0))

    def _steps(self, order: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
        bounds = np.searchsorted(at[order], np.arange(self.length + 2))
        for position in range(self.length + 1):
            yield order[bounds[position]:bounds[position + 1]]

    def forward(self, probs: np.ndarray) -> np.ndarray:
        """Probability of each word's beginnings (word, length, language), summed over segmentations."""
        sums = np.zeros((self.size, self.length + 1, probs.shape[1]))
        sums[:, 0] = 1
        for end, step in enumerate(self._steps(np.arange(len(self.end)), self.end)):
            self._add(sums, step, end, self.word, sums[self.word[step], self.start[step]] * probs[self.piece[step]])
        return sums

    def backward(self, probs: np.ndarray) -> np.ndarray:
        """Probability of each word's remainders from a position on."""
        sums = np.zeros((self.size, self.length + 1, probs.shape[1]))
        sums[np.arange(self.size), self.last] = 1
        order = np.lexsort((self.word, self.start))
        for start, step in reversed(list(enumerate(self._steps(order, self.start)))):
            self._add(sums, step, start, self.word, sums[self.word[step], self.end[step]] * probs[self.piece[step]])
        return sums

    @staticmethod
    def _add(sums, step, position, word, values) -> None:
        if len(step):
            first = np.flatnonzero(np.diff(word[step], prepend=-1))
            sums[word[step][first], position] += np.add.reduceat(values, first, axis=0)


@dataclass
class LanguageModel:
    """``probs[piece, language]``; its last row is the chance of a letter outside the vocabulary."""

    languages: list[str]
    trie: PieceTrie
    probs: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (at most ``PART_LENGTH`` letters) in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        step = max(1, HELD_SUMS // ((PART_LENGTH + 2) * max(1, len(self.languages))))
        for first in range(0, len(words), step):
            lattice = Lattice(words[first:first + step], self.trie)
            scores[first:first + step] = np.log(lattice.forward(self.probs)[np.arange(lattice.size), lattice.last])
        return scores


def parts(word: str) -> list[str]:
    return [word] if len(word) <= PART_LENGTH else [word[i:i + PART_LENGTH] for i in range(0, len(word), PART_LENGTH)]


def train(counts: dict[str, Counter], pieces: list[str], rounds: int = 6, smoothing: float = 0.02) -> LanguageModel:
    """Fit piece probabilities to word counts per language by expectation maximisation."""
    languages, trie = sorted(counts), PieceTrie(pieces)
    # Short pieces start out likelier, as they occur more often.
    start = np.array([10.0 ** -len(p) for p in pieces] + [1e-6])
    probs = np.repeat((start / start.sum())[:, None], len(languages), axis=1)
    # Languages are fitted one after another, each to its own words.
    for number, language in enumerate(languages):
        words = sorted(counts[language])
        if not words:
            continue
        weights = np.array([counts[language][w] for w in words], float)
        lattice, own = Lattice(words, trie), probs[:, number:number + 1]
        for _ in range(rounds):
            forward, backward = lattice.forward(own), lattice.backward(own)
            whole = forward[np.arange(len(words)), lattice.last, 0]
            share = (forward[lattice.word, lattice.start, 0] * own[lattice.piece, 0] * backward[lattice.word, lattice.end, 0]
                     * (weights / np.maximum(whole, 1e-300))[lattice.word])
            expected = np.bincount(lattice.piece, share, len(probs)) + smoothing
            own = (expected / expected.sum())[:, None]
        probs[:, number] = own[:, 0]
    return LanguageModel(languages, trie, probs)


def training_counts(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS, max_words: int = TRAINING_WORDS) -> dict[str, Counter]:
    """Counts of the ``max_words`` commonest words of each language in a bounded random sample of ``text, lang``.

    The sample is drawn by hash of the text, so it is the same in every run.
    Rows without text or language are not used.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(n)) < texts_per_language))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = labelled.where(chosen).select("lang", word.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    rows = top_n_per_group(counted, ["lang"], "word", "n", max_words).collect()
    counts: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for r in rows:
        for part in parts(r["word"]):
            counts[r["lang"]][part] += r["n"]
    return counts


class TextScorer:
    """Scores texts with a model, remembering the scores of up to ``MEMORY_SCORES`` words and languages."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.scores = np.zeros((0, len(model.languages)))
        self.room = max(2, MEMORY_SCORES // max(1, len(model.languages)))

    def _scores(self, words: list[str]) -> np.ndarray:
        """Scores of at most ``room`` different words."""
        rows = list(map(self.rows.get, words))
        if None not in rows:
            return self.scores[rows]
        new = [w for w, row in zip(words, rows) if row is None]
        if len(self.rows) + len(new) > self.room:
            self.rows, new = {}, words
        first = len(self.rows)
        if first + len(new) > len(self.scores):
            self.scores = np.resize(self.scores, (min(self.room, 2 * (first + len(new))), len(self.model.languages)))
        self.scores[first:first + len(new)] = self.model.word_scores(new)
        self.rows.update(zip(new, range(first, first + len(new))))
        return self.scores[[self.rows[w] for w in words]]

    def predict(self, texts: list[str | None], evidence_words: float = 10.0) -> Iterator[tuple[str, float]]:
        """Each text's likeliest language and its probability, as if the text had at most ``evidence_words`` such words.

        Without that bound every text of some length would score 1, and a
        mixed text could not be told from a pure one.
        """
        words = [letter_words(t) if t else [] for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        # Each distinct word is looked up once for all texts.
        number, distinct = pd.factorize(np.array([w for found in words for w in found], object))
        scores = np.zeros((len(distinct), len(self.model.languages)))
        for step in range(0, len(distinct), self.room // 2):
            scores[step:step + self.room // 2] = self._scores(distinct[step:step + self.room // 2].tolist())
        totals, filled = np.zeros((len(texts), len(self.model.languages))), np.flatnonzero(sizes)
        for language in range(len(self.model.languages) if len(filled) else 0):
            totals[filled, language] = np.add.reduceat(scores[number, language], (np.cumsum(sizes) - sizes)[filled])
        for total, size in zip(totals, sizes):
            if not size or not self.model.languages:
                yield UNDETERMINED, 0.0
                continue
            total = total * min(1.0, evidence_words / size)
            chance = np.exp(total - total.max())
            best = int(chance.argmax())
            yield self.model.languages[best], float(chance[best] / chance.sum())


def language_model(labelled: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Train on ``text, lang``; ``vocabulary`` is a sentencepiece model, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return train(training_counts(labelled), vocabulary_pieces(path))


def language_column(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """``lang_pred`` and ``score`` of a text column as one struct."""
    # The model has one row per vocabulary piece, whatever the input. A worker keeps it, with the words it has seen, for all its tasks.
    shared = spark.sparkContext.broadcast(TextScorer(model))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = shared.value
        for texts in batches:
            found = [row for i in range(0, len(texts), 200) for row in scorer.predict(list(texts[i:i + 200]))]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Spark computes a function again for every filter on its result unless it is said to be nondeterministic.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (columns of those names are replaced).

    Whole texts are read. A text that is null or has no letters is ``und``
    with score 0; so is every text if the model was trained on nothing.
    """
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "predicted__")]
    return (docs.select(*own, language_column(docs.sparkSession, model).alias("predicted__"))
            .select(*own, "predicted__.*"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2).select("text", "lang")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_model(training_rows(docs))
    return (predict_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
