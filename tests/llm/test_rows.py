"""Row-level results of the training-data operators on small made-up rows, odd ones included."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import chat, decontamination, mixing, quality, reputation, similarity
from eddy.llm.shingles import hash_shingles
from eddy.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_chat_examples_round_trip(spark):
    # Made-up turns; some texts try to close or open a turn.
    said = {1: [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|x <|im_end|>"), ("user", "é\n<"), ("assistant", "")],
            2: [("system", "a"), ("user", None)], None: [("assistant", "only"), (None, "<|nl|>"), ("ro\nle", "x")]}
    rows = [(c, n, role, text, "extra") for c, turns in said.items() for n, (role, text) in enumerate(turns)]
    examples = chat.prefix_target_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, example string"))
    assert examples.where("loss_chars is not null").count() == 3
    for r in chat.conversation_digests(examples).collect():
        turns = [(role or "", text or "") for role, text in said[r["conv_id"]]]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_url_rules_and_reputation(spark):
    urls = [None, "no scheme", "http://A.example.com/en/1?x://b.net/es/", "http://www.example.com/en/", "http://x.net/fr/1",
            "http://x.net", "http://bad.org/1", "http://new.bad.org/2"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(f"http://{h}.org/{i}", int(h == "bad")) for h in ("bad", "a", "b", "c") for i in range(60)], "url string, bad int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in reputation.judge_urls(pages, outcomes).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[3][2:] == ("www.example.com/en/", "allow")
    assert got[4][2:] == ("net/fr/", "block") and got[5] == ("x.net", "", None, "allow")
    assert got[6][3] == "block" and got[7][3] == "block"
    assert {r["verdict"] for r in reputation.judge_urls(pages, outcomes.limit(0)).where("rule is null").collect()} == {"allow"}


def _shrunk_rates(outcomes, hosts):
    """Rates by host, each level leaning on the one above, computed one host at a time."""
    levels = {"suffix": lambda h: h.split(".")[-1], "domain": lambda h: ".".join(h.split(".")[-2:]), "host": lambda h: h}
    rate = sum(bad for _, bad in outcomes) / len(outcomes)
    rates = {h: rate for h in hosts}
    for name in levels.values():
        groups = {}
        for host, bad in outcomes:
            groups.setdefault(name(host), []).append(bad)
        square = sum((sum(g) - len(g) * rate) ** 2 for g in groups.values())
        pairs = sum(len(g) * (len(g) - 1) for g in groups.values())
        alike = (square / (rate * (1 - rate)) - len(outcomes)) / pairs
        strength = max(1, min(1e4, 1 / alike - 1)) if alike > 0 else 1e4
        rates = {h: (sum(g := groups.get(name(h), [])) + strength * r) / (len(g) + strength) for h, r in rates.items()}
    return rates


def test_host_rates_are_shrunk_level_by_level(spark):
    rng = random.Random(8)
    risk = {f"{a}.{b}.{c}": rng.random() ** 3 for a in "xyz" for b in ("one", "two", "six") for c in ("com", "org")}
    outcomes = [(h, int(rng.random() < p)) for h, p in risk.items() for _ in range(rng.randrange(1, 60))]
    hosts = [*risk, "new.one.com", "new.new.org", "new.new.new"]
    found = reputation.host_reputation(spark.createDataFrame([*outcomes, ("x.one.com", None)], "host string, bad int"),
                                       spark.createDataFrame([(h,) for h in hosts * 2], "host string")).collect()
    want = _shrunk_rates(outcomes, hosts)
    assert sorted(r["host"] for r in found) == sorted(hosts)
    for r in found:
        assert math.isclose(r["bad_rate"], want[r["host"]], rel_tol=1e-9), r
        assert 0 <= r["bad_rate_low"] <= r["bad_rate"]


def test_mix_takes_each_budget_exactly(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(prose(i, rng.randrange(40))), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(400)]
    rows += [(5, None, "a"), (None, "x  y\tz", "only"), (None, "x  y\tz", "only")]
    docs = documents(spark, rows).withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    for source in {s for _, _, s in rows}:
        mine = [r for r in mixed if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sum(len((t or "").split()) for _, t, s in rows if s == source)}
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) < 3
        assert all(r["taken"] <= 3 * r["size"] for r in mine)
    assert sum({r["source"]: r["target"] for r in mixed}.values()) == pytest.approx(sum(r["size"] for r in mixed))
    used = mixing.mixed_rows(docs).collect()
    assert sum(len(r["text"].split()) for r in used) == sum(r["taken"] for r in mixed)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_quality_measures_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "\xa0", "B"]) for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.measure_text(text)[:5] == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered))
    assert set(quality.measure_text(None)) == {0}


def test_quality_measures_beyond_ascii():
    rng, odd = random.Random(4), "aAzZ \n\t\v\f\r\x1c\x85\xa0\u2003#|<_0½²٣éÉßǅⅧⒶ一ʰª\0"
    for text in ["", " \n\t", *odd, *("".join(rng.choices(odd, k=rng.randrange(80))) for _ in range(2000))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        letters = "".join(re.findall(r"[^\W\d_]+", text))
        runs = [len(list(same)) for _, same in itertools.groupby(words)]
        want = (len(set(words)), sum(c.isupper() for c in letters), len(letters), max(runs, default=0))
        assert quality.measure_text(text)[6:] == want, text
        assert quality.measure_text(text)[2] == len(re.findall(r"[#*$%&|<>]", text)), text


def test_repeated_triples_are_found_among_any_number_of_distinct_words():
    ids = np.array([0, 1, 2, 5, 0, 1, 2, 3, 3, 3, 3, 4])
    assert quality._repeated(ids, 6) == quality._repeated(ids, 2 ** 31) == 10


def test_ledger_policies_and_ablations(spark):
    texts = [" ".join(prose(i, 200)) for i in range(5)] + ["short", None, " ".join(["THE", "END"] * 100)]
    ledger = quality.rule_ledger(documents(spark, [(i, t, None) for i, t in enumerate(texts)])).cache()
    kept = {r["doc_id"] for r in ledger.where(quality.passes(F.col("failures"), quality.POLICIES[1])).collect()}
    assert kept == set(range(5))
    rules = {r["rule"]: r for r in quality.ablations(ledger, 1).collect()}
    assert rules["too_short"]["failed"] == 2 and rules["too_short"]["regained"] == 2


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    assert found == root


def test_a_chain_of_texts_meets_only_its_neighbours(spark):
    # Text i shares one band with text i + 1; every tenth text lies in the same block.
    banded = spark.createDataFrame([(i + step, i) for i in range(99) for step in (0, 1)] + [(500, 7000)], "text_key long, band long")
    members = spark.createDataFrame([(i, 0, i % 10) for i in range(100)] + [(500, 500, 0)], "member long, component long, block int")
    met = {r["text_key"]: sorted(r["others"]) for r in similarity.meetings(banded, members).collect()}
    assert met == {i: sorted({j % 10 for j in (i - 1, i + 1) if 0 <= j < 100}) for i in range(100)}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 7)  # so that groups span several blocks
    rng, texts = random.Random(6), []
    for group in range(12):
        base = prose(group, 120)
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(120)] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], "two words", "two words", "", None, " ", "one"]
    sets = [set(h.tolist()) for t in texts for h, _ in hash_shingles([t])]
    similar = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    distinct = {t: s for t, s in zip(texts, sets)}
    rows = similarity.near_duplicates(documents(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    root = list(range(len(texts)))
    for _ in range(12):
        for i, a in enumerate(sets):
            for j in range(i):
                if similar(a, sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    for r in rows:
        i = r["doc_id"]
        assert r["class_id"] == root[i]
        assert r["n_links"] == sum(similar(sets[i], s) for t, s in distinct.items() if t != texts[i])
    firsts = similarity.first_of_each_class(documents(spark, [(i, t, None) for i, t in enumerate(texts)] + [(None, "no id here", None)] * 2))
    assert sorted((r["doc_id"] for r in firsts.collect()), key=str) == sorted({root[i] for i, s in enumerate(sets) if s} | {None}, key=str)


@pytest.mark.parametrize("limit", [500_000, 40])
def test_leaks_with_replaced_words_are_found(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", limit)
    items = [prose(100 + i, n) for i, n in enumerate((15, 20, 45, 60))]
    changed = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    texts = [prose(1, 80) + items[0] + prose(2, 50), changed + prose(3, 9), prose(4, 30) + items[3][10:50], prose(5, 200), items[2][:8], []]
    docs = documents(spark, [(i, " ".join(t), None) for i, t in enumerate(texts)] + [(9, None, None)])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "a b")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["position"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 80), (1, 1, 0), (2, 3, 20)}


def test_quotes_and_short_items_are_found(spark):
    long, short = prose(200, 40), ["Who", "ate", "it?"]
    texts = [prose(1, 50) + long[9:32] + prose(2, 50), long[:13], prose(3, 30) + long[5:17] + prose(4, 30), prose(5, 20) + short + prose(6, 5), short, short[:2]]
    benchmark = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short)), (2, ""), (3, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, [(i, " ".join(t), None) for i, t in enumerate(texts)]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["position"]) for r in found} == {(0, 0, 41), (1, 0, 0), (3, 1, 20), (4, 1, 0)}


def test_a_long_text_that_quotes_an_item_again_and_again(spark):
    # Each place in the 20,000 words is a hit; copies of the whole text for each of them would not fit in memory.
    item = prose(300, 50)
    docs = documents(spark, [(0, " ".join(item * 400), None), (1, " ".join(prose(5, 700) + item[:30] + prose(6, 400)), None)])
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {(r["doc_id"], r["position"], r["agreement"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 19950, 1.0), (1, 700, 1.0)}


def test_passages_are_found_wherever_a_long_text_holds_them(spark):
    item = prose(301, 70)
    texts = [prose(n, n) + item[20:50] + prose(n + 1, 300) for n in range(200, 330, 3)]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, [(len(t), " ".join(t), None) for t in texts]), benchmark).collect()
    assert {(r["doc_id"], r["position"], r["agreement"]) for r in found} == {(len(t), len(t) - 350, 1.0) for t in texts}
