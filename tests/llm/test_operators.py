"""The text operators against brute force, on small made-up tables with nulls, copies and odd columns."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeline.llm import (line_dedup, merge_automaton, packing, quality_classifier, quality_rules, simhash,
                           substring_dedup, tokenize, toxicity, vector_search)
from lodgeline.session import share_package

# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key int, doc int, place int, row int, d double"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(seed: int, size: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, size))


def table(spark, texts: dict | list):
    share_package(spark)
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, None if n % 5 == 0 else "en", None if n % 7 == 0 else "s", None, 1, 2, 3, 4, 5.0) for n, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    shared = prose(99, 40)
    long = prose(7, 3000)
    out = {k: prose(k, 30 + 11 * k) for k in range(1, 12)}
    out |= {20: None, 21: "", 22: " \n\t ", 23: "one", 24: f"a {shared} b", 25: f"c {shared} d e", 26: long, 27: long,
            28: "é ü 日本 <|endoftext|>  x\n \ny", 29: f"{prose(30, 60)}\n{prose(31, 9)}\n\n{prose(31, 9)}s"}
    return out


def words(text):
    return (text or "").encode().split()


def test_repeated_passages(spark, texts):
    windows = Counter(tuple(w[i:i + 35]) for w in map(words, texts.values()) for i in range(len(w) - 34))
    want = {}
    for doc, w in ((k, words(t)) for k, t in texts.items()):
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = substring_dedup.remove_repeated_passages(table(spark, texts), 35).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want
    assert want[24][1] == 40 and want[26][1] == 3000


def test_first_copies_of_passages_stay(spark, texts):
    around = {40: f"{prose(50, 9)} {prose(99, 40)}", 41: " ".join(["again and"] * 60), 19: f"{prose(7, 3000)[:900]} {prose(99, 40)} x"}
    rows, seen, want = sorted((texts | around).items()), set(), {}
    for doc, text in rows:
        w, gone = words(text), set()
        for i in range(len(w) - 34):
            window = tuple(w[i:i + 35])
            gone |= set(range(i, i + 35)) if window in seen else set()
            seen.add(window)
        want[doc] = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
    rows += [rows[0], (19, around[19])]  # repeated rows are treated like the first
    found = substring_dedup.remove_repeated_passages(table(spark, rows[::-1]).repartition(5), 35, keep_first=True).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted([*want.items(), (1, want[1]), (19, want[19])])
    assert prose(99, 40) in want[19] and want[24] == "a b" and want[41] == "again and"


def test_rows_with_one_or_no_id_stay_apart(spark):
    same = prose(1, 50)
    rows = [(1, same), (1, prose(2, 80)), (None, same), (None, None), (1, prose(2, 80))]
    found = substring_dedup.remove_repeated_passages(table(spark, rows), 35).collect()
    assert sorted((r.n_words, r.n_removed) for r in found) == [(0, 0), (50, 50), (50, 50), (80, 80), (80, 80)]


def test_near_copies(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {k: int(r.fingerprint, 16) for k, r in found.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in found.items()} == group
    assert group[27] == 26 and group[22] == 20 and prints[20] == 0
    kept = simhash.first_of_groups(table(spark, [*texts.items(), (26, texts[26])]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_links_join_all_close_fingerprints_without_all_pairs():
    near = np.array([1 << a | 1 << b for a in range(20) for b in range(a)], np.uint64)
    assert len(simhash.links(np.unique(near), 3)) == len(near) - 1


def test_tokens_equal_the_library_and_decode_to_the_text(spark, texts):
    path = tokenize.tokenizer_path()
    spec, library = tokenize.read_tokenizer(path), Tokenizer.from_file(path)
    found = tokenize.decode_ids(tokenize.encode_texts(table(spark, texts), spec), spec).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_white_space_at_the_edges_of_texts_in_one_batch():
    spec, library = tokenize.read_tokenizer(tokenize.tokenizer_path()), Tokenizer.from_file(tokenize.tokenizer_path())
    draw = np.random.default_rng(2)
    parts = ["The end.", "New", " ", "  ", "\n", "\t", " x", "\u00a0", "it's", "12"]
    texts = ["The end.\n", " New text here"] + ["".join(draw.choice(parts, draw.integers(0, 8))) for _ in range(3000)]
    encoder = merge_automaton.text_encoder(spec)
    for start in range(0, len(texts), 50):
        batch = texts[start:start + 50]
        found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_batch(pa.array(batch))]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in batch]


def test_packing(spark, texts):
    path = tokenize.tokenizer_path()
    packed = packing.pack_documents(table(spark, texts), tokenize.read_tokenizer(path), capacity=256).toPandas()
    library = Tokenizer.from_file(path)
    for doc, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert len(pieces) == -(-len(ids) // 256)
    packed = packed.sort_values(["sequence_id", "offset"])
    groups = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == groups.cumsum() - packed["length"]).all() and groups.sum().max() <= 256


def test_two_shorter_pieces_replace_the_smallest():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy: 6 and 3, then 2 and 2; two of 2 fill the first
    assert packing.plan_sequences(counts) == [(1, [6, 2, 2]), (1, [3])]


def test_repeated_lines(spark, texts):
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found[27] == "" and found[26] == texts[26] and found[22] == texts[22] and found[20] == ""
    assert found[29].count("\n") == 2  # the last line differs from an earlier one by one letter


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def altered(line: str, draw: np.random.Generator) -> str:
    for _ in range(draw.integers(0, 5)):
        at = draw.integers(0, len(line))
        line = line[:at] + str(draw.choice(["", "x", line[at] + "y"])) + line[at + 1:]
    return line


@pytest.mark.parametrize("crowd", [4096, 2])
def test_lines_within_two_edits_equal_brute_force(spark, crowd):
    draw = np.random.default_rng(11)
    lines = [altered(prose(k % 12, 3 + k % 4)[:36], draw) for k in range(160)]
    texts = {k: "\n".join(lines[4 * k:4 * k + 4]) for k in range(40)}
    gone = {k for k, b in enumerate(lines) if any(a == b or min(len(a), len(b)) >= 20 and edit_distance(a, b) <= 2 for a in lines[:k])}
    want = {k: "\n".join(lines[j] for j in range(4 * k, 4 * k + 4) if j not in gone) for k in texts}
    found = line_dedup.remove_repeated_lines(table(spark, texts), crowd=crowd).collect()
    assert {r.doc_id: r.text for r in found} == want and 20 < len(gone) < 140


def test_keys_of_many_lines_travel_in_few_rows():
    lines = [f"{prose(k, 12)} {k}" for k in range(300)]
    rows = [row for batch in line_dedup._keys(2, 20, 8)(iter([pa.record_batch({"text": ["\n".join(lines), lines[7] + "x"]})])) for row in batch.to_pylist()]
    assert len(rows) == len({row["bucket"] for row in rows}) <= 8
    pairs = {(key, line) for row in rows for key, line in zip(np.frombuffer(row["keys"], np.uint64).tolist(), np.frombuffer(row["lines"], np.int64).tolist())}
    one, other = line_dedup._hashes(pa.array([lines[7], lines[7] + "x"])).tolist()
    assert {key for key, line in pairs if line == one} & {key for key, line in pairs if line == other}


def test_within_equals_edit_distance():
    draw = np.random.default_rng(2)
    for k in range(300):
        a = prose(k, 1 + k % 9)
        b = altered(altered(a, draw), draw)
        for edits in range(5):
            assert line_dedup.within(a, b, edits) == (edit_distance(a, b) <= edits)


@pytest.mark.parametrize("crowd", [4096, 2])
def test_long_lines_with_few_other_words_equal_brute_force(spark, crowd):
    draw = np.random.default_rng(5)
    lines = []
    for k in range(160):
        words = [f"{w}{n}" for w, n in zip(prose(k % 16, 8 + 5 * (k % 16)).split(), range(99))]
        for _ in range(draw.integers(0, 6)):
            at = draw.integers(0, len(words))
            words[at:at + 1] = [[], ["replaced"], [words[at], "inserted"]][draw.integers(0, 3)]
        lines.append(" ".join(words))
    split = [x.split() for x in lines]
    close = lambda a, b: edit_distance(split[a], split[b]) <= (min(len(split[a]), len(split[b])) + 10) // 20 or edit_distance(lines[a], lines[b]) <= 2
    gone = {k for k in range(160) if any(close(k, x) for x in range(k % 16, k, 16))}
    found = line_dedup.remove_repeated_lines(table(spark, dict(enumerate(lines))), crowd=crowd).collect()
    assert {r.doc_id for r in found if r.n_removed} == gone and 20 < len(gone) < 140


@pytest.mark.parametrize("scale", [1, 3 ** 17])  # large components have sums that floating point can't hold
def test_nearest_vectors(spark, scale):
    share_package(spark)
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (700, 5)) * scale
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (920, [1, None, 2, 3, 4]), (None, [1, 1, 1, 1, 1])]
    found = vector_search.exact_neighbours(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 7).toPandas()
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [k for k in np.lexsort((np.arange(700), -scores)) if k != query][:7]
        assert rows["vec_id"].tolist() == order and rows["score"].tolist() == scores[order].tolist()
    assert found["query_id"].nunique() == 35


def test_toxic_words_raise_the_score(spark):
    # Invented sentences; "grubnak" stands for an insult.
    documents = table(spark, [(k, prose(k, 40) + (" you grubnak" if k % 3 == 0 else "")) for k in range(240)] + [(999, None)])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(160)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents, labels).collect()}
    assert all((found[k] > 0.5) == (k % 3 == 0) for k in range(160, 240)) and found[999] < 0.5


def test_toxicity_made_of_ordinary_words(spark):
    # Invented sentences. Both kinds of texts hold the same words; only toxic ones hold them in this order.
    threat = "we know where you live and we will come".split()
    other = lambda k: np.random.default_rng(k).permutation(threat)
    documents = table(spark, {k: f"{prose(k, 40)} {' '.join(threat if k % 3 == 0 else other(k))} {prose(k + 1, 20)}" for k in range(360)} | {998: "", 999: None})
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents, labels).collect()}
    assert sum((found[k] > 0.5) == (k % 3 == 0) for k in range(240, 360)) >= 117 and found[998] == found[999] < 0.5


def test_toxicity_keeps_the_share_of_all_labels_when_a_class_is_cut(spark):
    # Invented sentences; "grubnak" stands for an insult. All toxic texts have it, and twice as many ordinary ones.
    documents = table(spark, [(k, prose(k, 40) + (" you grubnak" if k % 10 < 3 else "")) for k in range(1200)])
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(1000)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents, labels, sample_rows=100).collect()}
    assert 0.2 < np.mean([found[k] for k in range(1000, 1200) if k % 10 < 3]) < 0.5


def test_quality_rules_count_and_reject(spark):
    texts = {k: prose(k, 150) for k in range(80)} | {90: " ".join(w + "&&&" for w in prose(5, 150).split()), 91: "a b\na b\n\n a b", 92: None}
    texts |= {93: "a b c d e f a b c d e g h i"}
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(table(spark, texts)).collect()}
    assert (found[91].n_words, found[91].word_chars, found[91].n_dup_lines, found[92].n_words) == (6, 6, 1, 0)
    assert found[93].n_repeat_words == 10 and found[90].n_symbols == 450
    assert sum(found[k].kept for k in range(80)) >= 78 and not found[90].kept and not found[92].kept


def test_quality_views_learn_from_each_other(spark):
    documents = table(spark, {k: prose(k, 90).upper() if k % 4 == 0 else prose(k, 90) for k in range(400)} | {999: None})
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(200)], "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in quality_classifier.quality_scores(documents, labels).collect()}
    assert sum((found[k] > 0.5) == (k % 4 != 0) for k in range(200, 400)) >= 195 and len(found) == 401
