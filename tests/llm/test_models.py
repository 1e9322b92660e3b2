"""Trained operators: accuracy on rows they were not trained on, and exact parts against their definition."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eddy.llm import extraction, language, licences, personal_data
from eddy.llm.tagger import Tagger, encode
from eddy.sources.tables import read_table


def test_patterns_match_their_definition():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@ -+_%(2)3") for _ in range(60))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        spans = personal_data.pattern_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == emails
        assert [s[1:] for s in spans if s[0] == "ip"] == ips


def test_tagger_gradients_are_those_of_its_loss():
    tagger, rng = Tagger(("a",), hidden=3), np.random.default_rng(1)
    tagger.params = {k: v.astype(float) for k, v in tagger.params.items()}
    chars, tags = rng.integers(0, 9, (2, 5)), rng.integers(0, 3, (2, 5))

    def loss():
        scores, follow = tagger._tag_scores(chars), tagger.params["next"]
        total = 0.0
        for n in range(2):
            path = lambda ts: sum(scores[t, n, k] for t, k in enumerate(ts)) + sum(follow[a, b] for a, b in zip(ts, ts[1:]))
            every = [path(ts) for ts in np.ndindex(*[3] * 5)]
            total += np.log(np.exp(every).sum()) - path(tags[n])
        return total / 2

    grads = tagger._gradients(chars, tags)
    for name, place in (("in0", (int(chars[0, 1]), 2)), ("rec1", (1, 5)), ("out", (4, 1)), ("next", (1, 2)), ("bias", (1,))):
        before = tagger.params[name][place]
        tagger.params[name][place] = before + 1e-3
        up = loss()
        tagger.params[name][place] = before - 1e-3
        down = loss()
        tagger.params[name][place] = before
        assert grads[name][place] == pytest.approx((up - down) / 2e-3, abs=2e-3)


def test_tagger_finds_rewritten_items(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    held_back = F.xxhash64("text") % 4 == 0
    tagger = personal_data.train_tagger(docs.where(~held_back))
    around = F.regexp_extract("text", r"(?s).{0,80}[0-9@].{0,80}", 0)
    texts = [r[0] for r in docs.where(held_back).select(around).distinct().collect()]
    rng, cases = random.Random(7), []
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    for text in texts:
        for _, start, end in personal_data.pattern_spans(text)[:1]:
            # Made-up items take the place of the one that was there.
            card = next(c for c in iter(lambda: digits(16), None) if personal_data.passes_luhn(c))
            for kind, item in {"email": f"{rng.choice(('kim', 'o.lund', 'pat77'))}@{rng.choice(('mail', 'post.north'))}.org", "card": card,
                               "ip": ".".join(str(rng.randrange(256)) for _ in range(4)), "phone": "+" + digits(11)}.items():
                item = personal_data.rewritten(kind, item, rng)
                cases.append((text[:start] + item + text[end:], (kind, start, start + len(item))))
    found = personal_data.find_personal_data([t for t, _ in cases], tagger)
    for kind in personal_data.KINDS:
        hits = [any(s[0] == kind and s[1] <= want[1] and want[2] <= s[2] for s in base + added)
                for (_, want), (base, added) in zip(cases, found) if want[0] == kind]
        assert len(hits) > 50 and sum(hits) >= 0.9 * len(hits), (kind, sum(hits), len(hits))
    clean = {r["doc_id"]: (r["text"], r["base_spans"]) for r in personal_data.redact(spark.createDataFrame(
        [(0, "é a.b@c.de, 10.0.0.1 x", "own"), (1, None, "own")], "doc_id long, text string, base_spans string"), tagger).collect()}
    assert clean == {0: ("é <email>, <ip> x", "own"), 1: (None, "own")}


def test_tagger_finds_long_items_at_every_position():
    class Marked(Tagger):
        """Tags every run of ``#``."""

        def decode(self, chars):
            return np.where(chars == encode("#")[0], 2, 0)

    for size in (5, 47, 57, 95, 400):
        texts = ["a" * at + "#" * size + "b" * 70 for at in range(100)]
        marks = [np.array([at + size // 3]) for at in range(100)]
        assert Marked(("a",)).find(texts, marks) == [[("a", at, at + size)] for at in range(100)]


def test_segmentations_are_summed():
    trie = language.PieceTrie(["▁", "a", "b", "ab", "▁a"])
    probs = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.01]])
    model = language.LanguageModel(["x"], trie, probs)
    assert np.exp(model.word_scores(["ab", "c"]))[:, 0] == pytest.approx([0.1 * 0.2 * 0.3 + 0.1 * 0.15 + 0.05 * 0.3, 0.1 * 0.01])


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    found = language.document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found)
    model = language.language_model(language.training_rows(docs))
    odd = spark.createDataFrame([(None, "a"), ("", "b"), ("12 !! ² ½ Ⅷ", "c"), ("x" * 5000, "d")], "text string, score string")
    rows = language.predict_languages(odd, model).collect()
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and 0 <= rows[3]["score"] <= 1


def test_scores_do_not_depend_on_what_is_held_in_memory(monkeypatch):
    words = ["ab", "ba", "abba", "c", "baab", "aa"]
    model = language.train({"x": Counter(ab=3, abba=1), "y": Counter(ba=2, c=1), "z": Counter()}, ["▁", "a", "b", "ab", "▁a", "ba"])
    whole, texts = model.word_scores(words), ["ab c", "baab aa ab", "", "ba"]
    found = list(language.TextScorer(model).predict(texts))
    monkeypatch.setattr(language, "HELD_SUMS", 1)
    monkeypatch.setattr(language, "MEMORY_SCORES", 6)
    assert np.allclose(model.word_scores(words), whole) and np.allclose(np.isfinite(whole), True)
    assert list(language.TextScorer(model).predict(texts)) == found and found[2] == ("und", 0.0)


def test_licence_notices():
    ordinary = [" ".join(random.Random(i).choices("the of and wh er tion is was driver license old".split(), k=30)) for i in range(400)]
    model = licences.train_classifier(ordinary)
    text = "First line.\nReleased under the MIT License.\n\nhis driver license is old\nLicensed under the Apache License, Version 2.0."
    assert [(n, f) for n, f, _ in licences.scan_text(text, model)] == [(1, "mit"), (4, "apache")]
    mit, apache = text.split("\n")[1::3]
    filler = " ".join(ordinary[:3])
    gnu = licences.TEMPLATES["lgpl"][1]
    for line, families in ((f"{mit} {apache}", ["mit", "apache"]), (f"{filler} {apache} {filler} {mit} {filler}", ["apache", "mit"]),
                           ("Licensed under the Apache License, Version 2.0 or the MIT License.", ["apache", "mit"]),
                           *((" ".join(["of"] * n) + " " + gnu, ["lgpl"]) for n in range(0, 40, 3))):
        assert [f for _, f, _ in licences.scan_text(line, model)] == families, line
    affero = licences.TEMPLATES["agpl"][1] + ", either version 3 of the License, or (at your option) any later version."
    for line, families in ((affero, ["agpl"]), ("SPDX-License-Identifier: GPL-2.0-only", ["gpl"]), ("Released under the ISC License.", ["isc"]),
                           ("Licensed under the Acme Proprietary License, Version 2.0.", []), ("Released under the Foo License.", [])):
        assert [f for _, f, _ in licences.scan_text(line, model)] == families, line
    assert licences.scan_text(None, model) == licences.scan_text("", model) == []
    for templates in licences._template_words.values():
        for words in templates:
            assert len(words & licences.COMMON_WORDS) < licences.MIN_TEMPLATE_SHARE * min(len(words), licences.PIECE_WORDS * 2 // 3)


def test_licences_of_odd_documents(spark):
    rows = [(1, None, "own"), (2, "", "own"), (3, "x\nReleased under the MIT License.", "own"), (3, "x\nReleased under the MIT License.", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    model = licences.licence_classifier(docs)
    found = sorted((r["doc_id"], [(x["paragraph"], x["family"]) for x in r["licences"]]) for r in licences.with_licences(docs, model).collect())
    assert found == [(1, []), (2, []), (3, [(1, "mit")]), (3, [(1, "mit")])]
    assert licences.with_licences(docs.limit(0), model).count() == 0


def test_page_text(spark):
    page = """<html><body><div class="top-menu"><a href=x>Home</a></div><div id=content><h1>T{n} &amp; x</h1><p>a<b>b</b> c{n}<p>d&nbsp;e{n}
        <span class="ad">buy</span> f<div class="comments"><p>nice</div></div><script>var a="</p><p>no";</script><div>All rights</div><footer>f"""
    pages = spark.createDataFrame([(i, f"http://a.com/{i}", page.replace("{n}", str(i)), "z") for i in range(8)]
                                  + [(8, None, None, ""), (9, "http://b.com", "", ""), (10, "http://b.com", "<p>x<!-- y", "")],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extraction.extract_main_text(pages).collect()}
    assert got == {i: f"T{i} & x ab c{i} d e{i} f" for i in range(8)} | {8: "", 9: "", 10: "x"}


def page_texts(spark, pages):
    """Texts of made-up pages of one host."""
    rows = spark.createDataFrame([(i, f"http://a.com/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extraction.extract_main_text(rows).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    story = " ".join(f"word{i}" for i in range(60))
    article = f"<body><article><p>{story}</p><p>end</p></article></body>"
    assert page_texts(spark, [article] * 5) == [f"{story} end"] * 5
    near = [article.replace("end", f"end {i}") for i in range(5)]
    assert page_texts(spark, near) == [f"{story} end {i}" for i in range(5)]
    assert page_texts(spark, [p.replace("article", "div") for p in near]) == [f"{story} end {i}" for i in range(5)]
    # Copies of one page do not make its text boilerplate of the host.
    other = [f"<body><div><p>note</p><p>text {i}</p></div></body>" for i in range(2)]
    assert page_texts(spark, [other[0]] * 6 + [other[1]]) == ["note text 0"] * 6 + ["note text 1"]


def test_each_layout_of_a_host_has_a_template(spark):
    news = "<body><div class=strip>Home Politics</div><div class=story><p>news text number {i}</p></div></body>"
    shop = "<body><div class=ribbon>Cart Offers</div><div class=item><p>shop text number {i}</p><p>Free returns</p></div></body>"
    pages = [layout.replace("{i}", str(i)) for i in range(6) for layout in (news, shop)]
    assert page_texts(spark, pages) == [f"{kind} text number {i}" for i in range(6) for kind in ("news", "shop")]


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{}</article><div class=sidebar><article>other</article></div></div>",
    "<form><div class=menu><p>Home</div><div class='with-comments'><main>{}</main></div></form>",
    "<form action=x><div id=content>{}</div><div class=sidebar><p>other</div></form>",
    "<article>{}</article><div class=comments><article><p>a far longer comment than the article itself</article></div>",
])
def test_wrappers_around_the_main_text_are_not_set_aside(page):
    assert extraction.main_text(page.format("<h1>Title</h1><p>text</p>"), None, frozenset()) == "Title text"


def test_a_footer_is_not_the_main_text():
    assert extraction.main_text("<body><footer><p>All rights</p></footer></body>", None, frozenset()) == ""


def test_documents_in_close_languages_are_kept(spark):
    rows = [(i, f"the colour of the sea and the sky {'a' * (i // 3)}", lang) for i, lang in enumerate(["en", "en-GB", "en-US"] * 8)]
    docs = spark.createDataFrame([*rows, (99, "12 !!", "en")], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)


def test_texts_are_not_shuffled_to_drop_benchmark_leaks(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"as told: {passage}"), (2, "a text of its own")], "doc_id long, text string")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert [r["doc_id"] for r in kept.collect()] == [2]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    for name in ("class_id", "text_key", "base_spans", "score", "lang_pred", "item_id"):
        docs = docs.withColumn(name, F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns and 0.85 * docs.count() < kept.count() <= docs.count(), name
        assert kept.where("score <> 'own' or class_id <> 'own' or base_spans <> 'own'").count() == 0
        docs = kept
