"""Find licence notices in texts with a trained paragraph classifier, confirmed by comparison with templates.

Paragraphs are classified by logistic regression on hashed word n-grams. It is
trained on notices of each licence family and on ordinary paragraphs. The
``unknown`` class is calibrated on ordinary paragraphs held back from training:
a prediction counts only above the score that nearly none of them reaches. It
must also share most of the words of a template of its family.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import read_table

UNKNOWN = "unknown"
# Notices that name a licence or open its text, by family, as published by their authors.
TEMPLATES = {
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0-only"),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0"),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike License."),
    "eclipse": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only"),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC"),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT"),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0."),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal."),
}

FEATURES = 1 << 14
MAX_NGRAM = 3
# Ordinary paragraphs that training reads, and the share of held-back ones that may pass as a licence.
TRAINING_PARAGRAPHS, FALSE_POSITIVES = 2700, 0.001
MIN_TEMPLATE_SHARE = 0.6
# Longer paragraphs are judged in overlapping pieces of this many words, so a notice inside one is not diluted.
PIECE_WORDS = 40
# They are judged in these shorter pieces too, for notices of a few words.
SHORT_PIECES = (12, 4)

_words = re.compile(r"[^\W_]+(?:[.'-][^\W_]+)*").findall


def features(words: list[str]) -> np.ndarray:
    """Distinct hashed n-grams of one to ``MAX_NGRAM`` words."""
    found = {crc32(" ".join(words[i:i + n]).encode("utf-8", "surrogatepass")) % FEATURES
             for n in range(1, MAX_NGRAM + 1) for i in range(len(words) - n + 1)}
    return np.fromiter(found, np.int64, len(found))


def pieces(paragraph: str) -> list[list[str]]:
    """Lower-cased words of a paragraph, in overlapping pieces if it is long."""
    return word_pieces(_words(paragraph.lower()))


def word_pieces(words: list[str], size: int = PIECE_WORDS) -> list[list[str]]:
    if len(words) <= size:
        return [words] if words else []
    step = size // 2
    return [words[i:i + size] for i in range(0, len(words) - step, step)]


class Notice(NamedTuple):
    """A licence notice, the number of template words it holds, and its place in the words of a paragraph."""

    matched: int
    score: float
    family: str
    start: int
    end: int


@dataclass
class LicenceClassifier:
    """Softmax regression over ``families``, the last of which is ``unknown``; ``least`` is the calibrated minimum score."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least: float = 0.5

    def scores(self, words: list[str]) -> np.ndarray:
        active = features(words)
        z = self.weights[active].sum(axis=0) / np.sqrt(max(len(active), 1)) + self.bias
        z = np.exp(z - z.max())
        return z / z.sum()

    def predict(self, words: list[str]) -> tuple[str, float]:
        """Family and score of a piece; ``unknown`` unless the score is high enough and a template confirms it."""
        chance = self.scores(words)
        best = int(chance.argmax())
        if self.families[best] == UNKNOWN or chance[best] < self.least or template_share(self.families[best], words) < MIN_TEMPLATE_SHARE:
            return UNKNOWN, float(chance[-1])
        return self.families[best], float(chance[best])

    def notices(self, words: list[str], start: int = 0, lead: tuple[str, ...] = ()) -> Iterator[Notice]:
        """Every notice in a piece that begins at word ``start`` of its paragraph.

        The words around a notice are judged in turn. They may share its
        ``lead``, such as "licensed under", but need a word that only their family's templates have.
        """
        if _signs.isdisjoint(words):
            return
        family, score = self.predict([*lead, *words])
        if family == UNKNOWN or lead and _own_words[family].isdisjoint(words):
            return
        matched, first, end = notice_place(family, words)
        yield Notice(matched, score, family, start + first, start + end)
        lead = tuple(w for w in [*lead, *words[first:end]] if w in LEAD_WORDS)
        yield from self.notices(words[:first], start, lead)
        yield from self.notices(words[end:], start + end, lead)


_template_words = {family: [set(_words(t.lower())) for t in templates] for family, templates in TEMPLATES.items()}


def template_share(family: str, words: list[str]) -> float:
    """The largest share of a template's words that the piece holds; of as many as a piece can hold, for longer templates.

    Of the words that only this family's templates have, such as its name, the piece needs one if the template has any.
    """
    given, own = set(words), _own_words[family]
    return max((len(t & given) / min(len(t), PIECE_WORDS * 2 // 3) for t in _template_words[family]
                if own.isdisjoint(t) or not given.isdisjoint(t & own)), default=0.0)


# Words that ordinary texts are full of. Every other template word is a sign: they make up more than
# 1 - MIN_TEMPLATE_SHARE of each template, so no piece without one of them can be confirmed.
COMMON_WORDS = set("a an and any as at be by can for from in is it may not of or that the this to under v with you".split())
_signs = set().union(*(t for templates in _template_words.values() for t in templates)) - COMMON_WORDS


# Words that introduce the name of any licence, and those that only one family's templates have.
LEAD_WORDS = set("licensed released under the license".split())
_own_words = {family: set().union(*templates) - set().union(*(t for other, ts in _template_words.items() if other != family for t in ts))
              for family, templates in _template_words.items()}


def notice_place(family: str, words: list[str]) -> tuple[int, int, int]:
    """How many words of the family's best template a piece holds, and the shortest run of words that holds them all."""
    given = set(words)
    wanted = max((t & given for t in _template_words[family]), key=len)
    last: dict[str, int] = {}
    best = (len(words) + 1, 0, 0)
    for i, word in enumerate(words):
        if word in wanted:
            last[word] = i
            if len(last) == len(wanted):
                first = min(last.values())
                best = min(best, (i + 1 - first, first, i + 1))
    return len(wanted), best[1], best[2]


def notices(rng: random.Random, filler: list[list[str]], copies: int = 60) -> Iterator[tuple[str, list[str]]]:
    """Training notices: parts of templates with words lost, inside ordinary words."""
    for family, templates in TEMPLATES.items():
        for _ in range(copies):
            words = _words(rng.choice(templates).lower())
            if len(words) > PIECE_WORDS:
                start = rng.randrange(len(words) - PIECE_WORDS + 1)
                words = words[start:start + PIECE_WORDS]
            kept = [w for w in words if rng.random() > 0.05]
            around = rng.choice(filler)[:rng.choice((0, 0, 5, 15))] if filler else []
            yield family, (kept + around if rng.random() < 0.5 else around + kept)


def train_classifier(paragraphs: list[str], rounds: int = 12) -> LicenceClassifier:
    """Fit to the templates and to ``paragraphs`` taken as ordinary; every fourth one calibrates ``unknown``."""
    rng = random.Random(2)
    # An ordinary paragraph that holds most of a template's words would be a wrong example.
    ordinary = [p for text in paragraphs for p in pieces(text)
                if max(template_share(f, p) for f in TEMPLATES) < MIN_TEMPLATE_SHARE]
    training, held_back = [p for i, p in enumerate(ordinary) if i % 4], ordinary[::4]
    families = [*TEMPLATES, UNKNOWN]
    examples = [(families.index(f), features(w)) for f, w in notices(rng, training)] + [(len(families) - 1, features(p)) for p in training]
    model = LicenceClassifier(families, np.zeros((FEATURES, len(families))), np.zeros(len(families)))
    for round_ in range(rounds):
        rng.shuffle(examples)
        for label, active in examples:
            scale = 1 / np.sqrt(max(len(active), 1))
            z = model.weights[active].sum(axis=0) * scale + model.bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            pace = 1.0 / (1 + round_)
            model.weights[active] -= pace * scale * error
            model.bias -= 0.1 * pace * error
    top = [float(model.scores(p)[:-1].max()) for p in held_back]
    model.least = max(0.5, float(np.quantile(top, 1 - FALSE_POSITIVES))) if top else 0.5
    return model


def licence_classifier(docs: DataFrame, max_paragraphs: int = TRAINING_PARAGRAPHS) -> LicenceClassifier:
    """Train with the first paragraphs of a random but fixed sample of texts as ordinary ones."""
    sample = (docs.select(F.substring_index("text", "\n", 1).alias("text")).where("text <> ''").distinct()
              .orderBy(F.xxhash64("text"), "text").limit(max_paragraphs))
    return train_classifier([r["text"] for r in sample.collect()])


def scan_text(text: str | None, model: LicenceClassifier) -> list[tuple[int, str, float]]:
    """``(paragraph, family, score)`` of every licence family that a paragraph (line) of a text has a notice of.

    Pieces overlap, so one may hold only a part of a notice and take it for
    another family's: of notices that overlap, the one with more template words counts.
    """
    found = []
    for number, paragraph in enumerate(text.split("\n") if text else ()):
        words = _words(paragraph.lower())
        if _signs.isdisjoint(words):
            continue
        sizes = (PIECE_WORDS, *(size for size in SHORT_PIECES if size < len(words)))
        seen = sorted({n for size in sizes for i, p in enumerate(word_pieces(words, size)) for n in model.notices(p, i * (size // 2))}, reverse=True)
        scores: dict[str, tuple[int, float]] = {}
        taken = bytearray(len(words))
        for notice in seen:
            if not any(taken[notice.start:notice.end]):
                taken[notice.start:notice.end] = b"\1" * (notice.end - notice.start)
                start, score = scores.get(notice.family, (notice.start, 0.0))
                scores[notice.family] = min(start, notice.start), max(score, notice.score)
        found += [(number, family, score) for family, (_, score) in sorted(scores.items(), key=lambda item: item[1])]
    return found


def with_licences(docs: DataFrame, model: LicenceClassifier) -> DataFrame:
    """``docs`` with ``licences``: an array of ``paragraph, family, score`` (a column of that name is replaced).

    Whole texts are read; paragraphs are lines, counted from 0. Null and empty
    texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES rows, whatever the input

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"paragraph": n, "family": f, "score": s} for n, f, s in scan_text(t, shared.value)] for t in texts], dtype=object)

    own = [c for c in docs.columns if c != "licences"]
    return docs.select(*own, F.pandas_udf(scan, "array<struct<paragraph: int, family: string, score: double>>")("text").alias("licences"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families found in every document, in order, and the paragraphs that name them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_licences(docs, licence_classifier(docs))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")
