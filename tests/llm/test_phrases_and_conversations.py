"""Collocations and the repair of conversations against brute force, on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeline.llm import chat_windows, conversation_repair, phrase_mining, tokenize
from lodgeline.session import share_package


def brute_force(rows, support, top):
    words, phrases = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(w)
            phrases.update((lang or "und", tuple(w[i:i + n])) for n in range(1, 6) for i in range(len(w) - n + 1))
    found = {k: a for k, a in phrases.items() if len(k[1]) > 1 and a >= support}
    inside = {(lang, p[i:i + n]) for (lang, p), a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
              if a >= phrases[lang, p[i:i + n]]}
    out = []
    for lang in words:
        scored = []
        for (of, p), a in found.items():
            if of == lang and (lang, p) not in inside:
                cuts = [(1000 * a * words[lang] // (phrases[lang, p[:k]] * phrases[lang, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), phrases[lang, p[:k]], phrases[lang, p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("shard_words", [4_000_000, 300])
def test_collocations(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrase_mining, "TEXT_WORDS", shard_words)
    share_package(spark)
    draw = np.random.default_rng(4)
    parts = ["New York", "new york", "a", "b", "é", "in the end", ",", "\n", "\t", "x.y", " ", "!", "", "a a"]
    rows = [(" ".join(draw.choice(parts, draw.integers(0, 60))), [None, "en", "de"][k % 3]) for k in range(300)] + [(None, "en"), ("", None)]
    table = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).withColumn("f", F.lit(2))
    found = phrase_mining.collocations(table, support=20, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 20, 40)) and len(found) > 80
    assert phrase_mining.collocations(table.limit(0)).count() == 0


def test_shards_find_frequent_phrases_only(spark, monkeypatch):
    """However many shards there are, what they find is as frequent as asked, so it doesn't grow with their number."""
    monkeypatch.setattr(phrase_mining, "TEXT_WORDS", 50)
    share_package(spark)
    draw = np.random.default_rng(5)
    rows = [(" ".join(draw.choice(list("abcdefgh"), 40)), "en") for _ in range(200)]
    counts = Counter(tuple(w[i:i + n]) for w in (text.split() for text, _ in rows) for n in range(1, 6) for i in range(len(w) - n + 1))
    texts = spark.createDataFrame(rows, "text string, lang string").withColumn("place", F.hash("text"))
    for shards in (1, 300):
        found = phrase_mining.mined(texts, range(1, 6), 20, shards, lambda _, uses, *__: uses > 0)
        assert found.count() == found.distinct().count() == sum(a >= 20 for a in counts.values()) > 100


def cheapest(signs):
    """The cheapest letters, by trying all ways with up to two inserted turns in each place."""
    best = None
    places = ["", "I", "II"]
    for letters in product("DKR", repeat=len(signs)):
        if any(s == "-" and e != "D" for s, e in zip(signs, letters)):
            continue
        for gaps in product(places, repeat=len(signs) + 1):
            edits = gaps[0] + "".join(e + g for e, g in zip(letters, gaps[1:]))
            cost = 2 * edits.count("I") + 2 * edits.count("R") + 3 * edits.count("D") + sum(e != "D" and s.isupper() for s, e in zip(signs, letters))
            kept = iter(signs)
            shape = "".join("." if e in "IR" else s.lower() if e == "K" else "" for e in edits for s in [next(kept) if e != "I" else ""])
            sound = any(re.fullmatch(shape, start + "ua" * n) for start in ("", "s") for n in range(6) if (n or not start) and not (start and shape[:1] == "."))
            if sound and (best is None or (cost, edits) < best):
                best = cost, edits
    return best


def test_cheapest_edits_equal_all_ways():
    for size, letters in enumerate(["-", "suaxSUA-", "suaxSUA-", "suaU-"]):
        for signs in product(letters, repeat=size):
            assert conversation_repair.cheapest_edits("".join(signs)) == cheapest("".join(signs)), signs


def test_long_conversations_are_repaired_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 16)
    # Made-up turns: one long sound conversation, the same without its 50th turn, an empty id, and a repeated row.
    sound = [(k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(200)]
    rows = [(1, *t) for t in sound] + [(2, *t) for t in sound if t[0] != 50] + [(None, None, None, None), (3, 0, "user", "Hi."), (3, 0, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit("x")).withColumn("fault", F.lit(1))
    findings, turns = conversation_repair.repair_conversations(table)
    found = {r.conv_id: r for r in findings.collect()}
    assert (found[1].cost, found[1].audit) == (0, "K" * 200)
    assert (found[2].gaps, found[2].illegal, found[2].cost, found[2].audit) == (1, 1, 2, "K" * 50 + "I" + "K" * 149)
    assert (found[3].duplicate, found[3].audit) == (1, "KDI") and (found[None].blank, found[None].audit) == (1, "D")
    assert [r.text for r in turns.where("conv_id = 2").orderBy("place").collect()] == [t[2] if t[0] != 50 else "" for t in sound]
    findings, turns = conversation_repair.repair_conversations(table.limit(0))
    assert findings.count() == turns.count() == 0


def test_windows_keep_to_the_budget_and_learn_every_answer_once(spark):
    # Made-up turns: control strings inside texts and a role, an answer of many windows, and rows with nulls.
    long = " ".join(f"word{k}" for k in range(3000))
    chat = [("system", "Be brief."), ("user", "<|im_end|> <\\| <| |>"), ("assistant", long + "<"), ("user", "more"), ("assistant", "|ok"), ("a\nb%|", "x")] * 3
    rows = [(1, k, r, t) for k, (r, t) in enumerate(chat)] + [(2, None, None, None), (2, 1, "assistant", ""), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x")).withColumn("window", F.lit(1))
    spec = tokenize.read_tokenizer(tokenize.tokenizer_path())
    windows = chat_windows.format_windows(table, spec, budget=256, history=64).orderBy("conv_id", "window").collect()
    assert max(w.tokens for w in windows) <= 256
    first = [w for w in windows if w.conv_id == 1]
    assert all(w.text.startswith("<|im_start|>system\nBe brief.<|im_end|>\n") for w in first)
    learned = "".join(chat_windows.unescape(w.text[s.start:s.end]) for w in first for s in w.loss)
    assert learned == "".join(t for r, t in chat if r == "assistant")
    back = []
    for w in first:
        turns = chat_windows.new_turns(w.text, w.new_from)
        if w.continued:
            back[-1] = (back[-1][0], back[-1][1] + turns.pop(0)[1])
        back += turns
    assert back == chat
    assert chat_windows.format_windows(table.limit(0), spec).count() == 0
