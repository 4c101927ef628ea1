"""Toxicity of documents by Kneser-Ney models of toxic and of ordinary text.

One pair of models spells words letter by letter (bytes, with the seven before), another follows texts word by word,
each after the word before it. The two classes have their own counts for full contexts; both back off to the same
lower orders, built from continuation counts of all text together. Rare expressions are thus smoothed alike and
cancel out, while spellings and turns of phrase typical of one class tell them apart.
A text is judged by the difference of its log-likelihoods, divided by its length, and by the words that speak most
for toxicity, so that one insult in a long text still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.logistic import fit_logistic
from lodgeline.llm.words import positions, slices, word_codes, word_hashes

CONTEXT = 7  # with the letter itself, eight bytes: one 64-bit number
DISCOUNT = 0.75
LETTER, WORD = 8, 32  # bits that a letter and a word take in such a number
WIDEST = (1, 4, 16)  # evidence of a text: the means of so many of its highest word scores, beside the mean of all
EVIDENCE = [f"{level}{n}" for level in ("letters", "words") for n in (*WIDEST, "all")]


def spellings(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of the words, and the space after each, with the CONTEXT letters before it, as one number;
    and the number of letters of each word."""
    data = np.frombuffer(b"".join([b" " * CONTEXT + w + b" " for w in words]), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    grams = np.zeros(max(len(data) - CONTEXT, 0), np.uint64)
    for k in range(CONTEXT + 1):
        grams = grams << np.uint64(8) | data[k:len(grams) + k]
    _, place = positions(sizes + CONTEXT)
    return grams[np.flatnonzero(place >= CONTEXT) - CONTEXT], sizes


def word_pairs(codes: np.ndarray, counts: np.ndarray, words: pa.Array) -> np.ndarray:
    """Every word of the texts after the word before it (none for a text's first), as one number of their hashes."""
    own = (word_hashes(words) >> np.uint64(WORD))[codes]
    before = np.roll(own, 1)
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return before << np.uint64(WORD) | own


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spellings and pairs of words with how often toxic and ordinary text holds them."""
    for batch in slices(batches):
        codes, counts, words = word_codes(batch["text"], lower=True)
        toxic = np.repeat(batch["toxic"].to_numpy() == 1, counts)
        grams, sizes = spellings(words.cast(pa.binary()).to_pylist())
        uses = [np.repeat(np.bincount(codes[x], minlength=len(words)), sizes) for x in (toxic, ~toxic)]
        for bits, grams, uses in ((LETTER, grams, uses), (WORD, word_pairs(codes, counts, words), (toxic, ~toxic))):
            found, inverse = np.unique(grams, return_inverse=True)
            both = [np.bincount(inverse, x, len(found)).astype(np.int64) for x in uses]
            yield pa.record_batch({"bits": np.full(len(found), bits, np.int32), "gram": found.view(np.int64), "toxic": both[0], "ordinary": both[1]})


def _shared(grams: np.ndarray, units: int, bits: int) -> np.ndarray:
    """Kneser-Ney probability of each gram's last unit (letter or word) after the units - 1 before it, by the number
    of different units that precede each sequence among the distinct grams."""
    kept = np.uint64((1 << bits * units) - 1)
    found, inverse, counts = np.unique(grams & kept, return_inverse=True, return_counts=True)
    if units == 1:
        return (counts / counts.sum())[inverse]
    _, context = np.unique(found >> np.uint64(bits), return_inverse=True)
    total, kinds = np.bincount(context, counts)[context], np.bincount(context)[context]
    lower = _shared(found, units - 1, bits)
    return ((np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total)[inverse]


class Contrast:
    """Log-likelihood ratios, toxic over ordinary, of every counted gram and of every context's back-off."""

    def __init__(self, counts: pd.DataFrame, bits: int):
        counts = counts[counts["bits"] == bits]
        grams = counts["gram"].to_numpy(np.int64).view(np.uint64)
        order, self.bits = np.argsort(grams), np.uint64(bits)
        self.grams = grams[order]
        shared = _shared(self.grams, 64 // bits - 1, bits) if len(grams) else np.empty(0)
        self.contexts, context = np.unique(self.grams >> self.bits, return_inverse=True)
        ratio, backoff = np.zeros(len(grams)), np.zeros(len(self.contexts))
        for sign, column in ((1, "toxic"), (-1, "ordinary")):
            seen = counts[column].to_numpy(np.int64)[order]
            total, kinds = np.bincount(context, seen), np.bincount(context, seen > 0)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            own = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[context]
            ratio += sign * np.log(own + weight[context] * shared)
            backoff += sign * np.log(weight)
        self.ratio, self.backoff = ratio.astype(np.float32), backoff.astype(np.float32)

    def ratios(self, grams: np.ndarray) -> np.ndarray:
        """The ratio of each gram; contexts that neither class has seen say nothing."""
        if not len(self.grams):
            return np.zeros(len(grams))
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        values = np.where(self.grams[at] == grams, self.ratio[at], np.nan)
        rest = np.flatnonzero(np.isnan(values))
        at = np.minimum(np.searchsorted(self.contexts, grams[rest] >> self.bits), len(self.contexts) - 1)
        values[rest] = np.where(self.contexts[at] == grams[rest] >> self.bits, self.backoff[at], 0)
        return values


def text_evidence(letters: Contrast, words: Contrast, texts: pa.Array) -> np.ndarray:
    """The columns of EVIDENCE for each text: for both kinds of models the means of the WIDEST highest word scores, where
    absent and negative ones count 0, and the mean over the whole text."""
    codes, counts, known = word_codes(texts, lower=True)
    owner, place = positions(counts)
    grams, sizes = spellings(known.cast(pa.binary()).to_pylist())
    spelled = np.add.reduceat(letters.ratios(grams), np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)
    columns = []
    for ratios, length in ((spelled[codes], sizes[codes]), (words.ratios(word_pairs(codes, counts, known)), np.ones(len(codes)))):
        highest = np.maximum(ratios / np.sqrt(length), 0)
        highest = highest[np.lexsort((-highest, owner))]
        columns += [np.bincount(owner[place < n], highest[place < n], len(counts)) / n for n in WIDEST]
        columns.append(np.bincount(owner, ratios, len(counts)) / np.maximum(np.bincount(owner, length, len(counts)), 1))
    return np.stack(columns, axis=1)


def toxicity_scores(documents: DataFrame, labelled: DataFrame, sample_rows: int = 6_000) -> DataFrame:
    """doc_id and score (0 to 1) of every row of documents; only its text is looked at.

    labelled(doc_id, toxic) names the rows to learn from. At most `sample_rows` of each class are used, chosen
    by a hash of doc_id. Each half of them is scored by the models of the other half, which turns evidence
    into a probability, given the share of toxic rows among all labels; the final model counts both. Null and
    empty texts get the score of no evidence; without labels of both classes every score is 0.
    """
    spark = documents.sparkSession
    known = labelled.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = dict(known.groupBy(F.col("toxic").cast("int")).count().collect())
    draw = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(draw).limit(sample_rows).unionByName(
        known.where("toxic = 0").orderBy(draw).limit(sample_rows)).withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(2)))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 * sample_rows labels
    counted = texts.select("text", F.col("toxic").cast("int").alias("toxic"), "fold")
    repeated = (F.col("bits") == LETTER) | (F.col("toxic") + F.col("ordinary") > 1)  # pairs of words seen once say little, and are most
    halves = [counted.where(F.col("fold") == fold).drop("fold").mapInArrow(_counted, "bits int, gram long, toxic long, ordinary long")
              .groupBy("bits", "gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).where(repeated).toArrow().to_pandas() for fold in (0, 1)]

    def evidence(rows: DataFrame, counts: pd.DataFrame) -> DataFrame:
        """key and the evidence of every row's text."""
        models = spark.sparkContext.broadcast([Contrast(counts, bits) for bits in (LETTER, WORD)])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = text_evidence(*models.value, batch["text"])
                yield pa.record_batch({"key": batch["key"]} | dict(zip(EVIDENCE, found.T)))

        return rows.select("text", F.col(rows.columns[0]).cast("long").alias("key")).mapInArrow(run, "key long, " + ", ".join(f"{name} double" for name in EVIDENCE))

    held = pd.concat([evidence(texts.where(F.col("fold") == 1 - fold).select("toxic", "text"), halves[fold]).toArrow().to_pandas() for fold in (0, 1)])
    if held["key"].nunique() < 2:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    *weights, constant = fit_logistic(held.drop(columns="key").to_numpy(), held["key"].to_numpy(float)).tolist()
    # Where one class was cut more than the other, the sample's odds of toxicity differ from those of all labels.
    constant += float(np.log(max(sizes[1] / sample_rows, 1)) - np.log(max(sizes[0] / sample_rows, 1)))
    found = evidence(documents.select("doc_id", "text"), pd.concat(halves).groupby(["bits", "gram"], as_index=False).sum())
    total = sum((w * F.col(name) for w, name in zip(weights, EVIDENCE)), F.lit(constant))
    return found.select(F.col("key").alias("doc_id"), (1 / (1 + F.exp(-total))).alias("score"))
