"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the well-formed ones. A character tagger, trained on what the
patterns find and on the same items written in ways they miss, adds the rest.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.tagger import Span, Tagger
from eddy.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Texts the tagger learns from, and characters kept around their first candidate.
TRAINING_TEXTS, CONTEXT = 1200, 80

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_digits = re.compile(r"[0-9]")
# Every kind holds a digit or an at-sign, which may be spelt out: in brackets, or with a spelt-out dot after the host.
_candidate = re.compile(r"[0-9@]|[\[({<]\s?at\s?[\])}>]|\sat\s(?=[\w-]+(?:[.\s][\w-]+){0,8}?\sdot\s)", re.I)


def passes_luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    digits = "".join(_digits.findall(text))
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind, then position; a match that fails its check is dropped, not shortened."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL_PART))
        domain = _domain.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            spans.append(("email", start, end))
        else:
            end = at + 1
        at = text.find("@", end)
    if _digits.search(text):
        spans += [("ip", *m.span()) for m in _ip.finditer(text) if is_ip(m[0])]
        spans += [("card", *m.span()) for m in _card.finditer(text) if len(m[0]) >= 13 and is_card(m[0])]
        spans += [("phone", *m.span()) for m in _phone.finditer(text) if 9 <= len(_digits.findall(m[0])) <= 15]
    return spans


_dot = r"(?:\.|\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s)"
_spelt_email = re.compile(rf"[\w%+-]+(?:{_dot}[\w%+-]+)*(?:\s?@\s?|\s?[\[({{<]\s?at\s?[\])}}>]\s?|\sat\s)[\w-]+(?:{_dot}[\w-]+)+", re.I)


def plausible(kind: str, text: str) -> bool:
    """Whether what the tagger marked can be of that kind at all."""
    n = len(_digits.findall(text))
    if kind == "email":
        return bool(_spelt_email.fullmatch(text))
    if kind == "ip":
        parts = re.split(r"\s?\.\s?|\s?[\[({<]\.[\])}>]\s?", text)
        return len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) for p in parts) and is_ip(".".join(parts))
    if kind == "card":
        return is_card(text) and not re.search(r"[^0-9 ./_-]", text)
    return 9 <= n <= 15 and bool(re.fullmatch(r"(?:00|\+|\()?[0-9][0-9 ()./-]+[0-9]", text)) and bool(re.search(r"[ ()./-]", text))


def snapped(span: Span, text: str) -> Span:
    """An address that the tagger marked, from its first character to its last; other kinds stay as marked."""
    kind, start, end = span
    if kind != "email":
        return span
    while start and text[start - 1] in _LOCAL_PART:
        start -= 1
    while end < len(text) and (text[end].isalnum() or text[end] == "-"):
        end += 1
    whole = _spelt_email.search(text, start, end)
    return (kind, *whole.span()) if whole else span


def rewritten(kind: str, text: str, rng: random.Random) -> str:
    """The same item as people write it to be read, not parsed."""
    digits = "".join(_digits.findall(text))
    if kind == "email":
        opened, closed = rng.choice(("[]", "()", "{}", "  "))
        space = rng.choice(("", " ")) if opened != " " else ""
        name, host = text.split("@")
        if opened == " " or rng.random() < 0.3:
            host = host.replace(".", f"{space}{opened}dot{closed}{space}")
        return f"{name}{space}{opened}at{closed}{space}{host}"
    if kind == "ip":
        return text.replace(".", rng.choice(("[.]", " . ", "(.)")))
    if kind == "card":
        return rng.choice((".", "/", "_")).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return rng.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "001 {} {} {}")).format(local[:3], local[3:6], local[6:])


def made_up_address(rng: random.Random) -> str:
    """An address of random letters, so that the tagger learns the form and not the names of the sample."""
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 11)))
    name = word() + rng.choice(("", "", f".{word()}", f"_{word()}", str(rng.randrange(1000))))
    return f"{name}@{'.'.join(word() for _ in range(rng.choice((1, 1, 2))))}.{rng.choice(('com', 'org', 'net', 'info', 'de', 'fr', 'co.uk'))}"


def training_examples(texts: list[str], copies: int = 4) -> list[tuple[str, list[Span]]]:
    """Texts with the spans that patterns find, and ``copies`` of each in which every span is rewritten."""
    rng, examples = random.Random(1), []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: s[1])
        spans = [s for s, before in zip(spans, [("", 0, 0), *spans]) if s[1] >= before[2]]
        examples.append((text, spans))
        for _ in range(copies if spans else 0):
            written, moved, end = "", [], 0
            for kind, start, stop in spans:
                written += text[end:start]
                item = made_up_address(rng) if kind == "email" and rng.random() < 0.7 else text[start:stop]
                item = rewritten(kind, item, rng)
                moved.append((kind, len(written), len(written) + len(item)))
                written, end = written + item, stop
            examples.append((written + text[end:], moved))
    return examples


def train_tagger(docs: DataFrame, max_texts: int = TRAINING_TEXTS) -> Tagger:
    """A tagger trained on the surroundings of the first candidate in a random but fixed sample of texts."""
    around = F.regexp_extract("text", rf"(?s).{{0,{CONTEXT}}}[0-9@].{{0,{CONTEXT}}}", 0)
    sample = (docs.where(F.col("text").rlike("[0-9@]")).select(around.alias("text"))
              .distinct().orderBy(F.xxhash64("text"), "text").limit(max_texts))
    tagger = Tagger(KINDS)
    tagger.train(training_examples([r["text"] for r in sample.collect()]))
    return tagger


def find_personal_data(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the spans that patterns find and those that the tagger adds beside them."""
    marks = [np.fromiter((m.start() for m in _candidate.finditer(t)), np.int64) for t in texts]
    results = []
    for text, tagged in zip(texts, tagger.find(texts, marks)):
        base = pattern_spans(text)
        added = [s for s in dict.fromkeys(snapped(s, text) for s in tagged) if plausible(s[0], text[s[1]:s[2]]) and all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        results.append((base, added))
    return results


def personal_data_column(spark: SparkSession, tagger: Tagger, text: str = "text") -> Column:
    """``base_spans`` and ``added_spans`` of a text column as one struct."""
    shared = spark.sparkContext.broadcast(tagger)  # a few thousand numbers

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = [t or "" for t in texts]
            found = [pair for i in range(0, len(texts), 500) for pair in find_personal_data(texts[i:i + 500], shared.value)]
            as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            yield pd.DataFrame({"base_spans": [as_rows(b) for b, _ in found], "added_spans": [as_rows(a) for _, a in found]})

    spans = "array<struct<kind: string, start: int, end: int>>"
    return F.pandas_udf(find, f"base_spans {spans}, added_spans {spans}")(text)


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``base_spans`` and ``added_spans``: arrays of ``kind, start, end`` (code points, end exclusive).

    Whole texts are read. A null or empty text has no spans. Columns of those
    names are replaced. An empty table gives an empty result.
    """
    own = [c for c in docs.columns if c not in ("base_spans", "added_spans", "found__")]
    return (docs.select(*own, personal_data_column(docs.sparkSession, tagger).alias("found__"))
            .select(*own, "found__.*"))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, such as ``<email>``; a null text stays null.

    All columns are kept, whatever their names.
    """
    found = docs.select("*", personal_data_column(docs.sparkSession, tagger).alias("found__"))
    spans = F.array_sort(F.transform(F.concat("found__.base_spans", "found__.added_spans"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def replace(done, span):
        # A span that begins inside the one before adds only what follows it.
        return F.struct(F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"])),
                                 F.when(span["end"] > done["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate(spans, start, replace, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of personal data in every document.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` describe what the
    patterns find; ``spans`` lists these and the tagger's.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, train_tagger(docs))
    order = F.array(*map(F.lit, KINDS))

    def written(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
                        written(F.concat("base_spans", "added_spans")).alias("spans"))
