"""Quality of documents by co-training two classifiers with separate views.

One reads the text content, as shares of its three-letter sequences. The other never sees letters in order: it
has the page's metadata (language, source, length) and layout. Both start from the same labels. Round by round
each labels the unlabelled pages that it is surest of, and the other learns from those. Labels kept aside then
calibrate the two and weigh them against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.logistic import chance, fit_logistic
from lodgeline.llm.words import mixed, positions, slices, word_codes

SEQUENCES, NAMES = 256, 16  # numbers of columns that letter sequences, and languages and sources, are hashed to
ROUNDS, SUREST = 5, 200  # rounds of co-training, and pages that each view labels for the other in one
SMALL_BATCH = 2 << 20


def _sequences(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed three-letter sequences; text ends are padded by spaces."""
    data = np.frombuffer(b"".join([b"  " + t for t in texts]) + b"  ", np.uint8).astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(24)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    counts = np.bincount(owner * SEQUENCES + code, minlength=len(texts) * SEQUENCES).reshape(-1, SEQUENCES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hashed(names: pa.Array) -> np.ndarray:
    """One column of NAMES is 1 for each name; null counts as a name."""
    coded = names.cast(pa.string()).fill_null("").dictionary_encode()
    column = np.array([sum(mixed(np.frombuffer(x.encode().ljust(-(-len(x.encode()) // 8) * 8 or 8), np.uint64))) % np.uint64(NAMES)
                       for x in coded.dictionary.to_pylist()], np.int64)
    return np.eye(NAMES)[column[coded.indices.to_numpy()]]


def _layout(batch: pa.RecordBatch, texts: list[bytes]) -> np.ndarray:
    """Length, lines, words and their variety, and shares of kinds of letters."""
    codes, counts, _ = word_codes(batch["text"])
    owner, _ = positions(counts)
    distinct = np.bincount(np.unique(owner * (codes.max(initial=0) + 1) + codes) // (codes.max(initial=0) + 1), minlength=len(texts))
    size = np.array([len(t) for t in texts]) + 1.0
    lines = np.array([t.count(b"\n") for t in texts]) + 1.0
    kept = lambda drop: np.array([len(t) - len(t.translate(None, drop)) for t in texts]) / size
    upper, digits = kept(bytes(range(65, 91))), kept(bytes(range(48, 58)))
    marks = kept(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
    return np.stack([np.log(size), np.log(lines), np.log(size / lines), size / (counts + 1) / 10, distinct / (counts + 1) ** 0.9,
                     upper, digits, marks], axis=1)


def views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of the text content and of the page's metadata."""
    texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
    return _sequences(texts), np.hstack([_layout(batch, texts), _hashed(batch["lang"]), _hashed(batch["source"])])


class View:
    """A classifier over one view, on features brought to one scale."""

    def __init__(self, features: np.ndarray, target: np.ndarray):
        self.middle, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.weights = fit_logistic((features - self.middle) / self.spread, target, ridge=3.0)

    def logit(self, features: np.ndarray) -> np.ndarray:
        return (features - self.middle) / self.spread @ self.weights[:-1] + self.weights[-1]


def co_train(labelled: tuple, target: np.ndarray, unlabelled: tuple) -> tuple[list[View], np.ndarray]:
    """Classifiers of both views, and the weights that combine their logits (the constant last).

    A fifth of the labelled rows is kept aside for the weights. Each round, a view hands the other the SUREST
    unlabelled rows of its own, split between the classes as the labels are."""
    aside = np.arange(len(target)) % 5 == 0
    known = [[x[~aside]] for x in labelled]
    targets, free = [[target[~aside]], [target[~aside]]], np.ones(len(unlabelled[0]), bool)
    good = max(1, int(round(SUREST * target.mean())))
    for turn in range(ROUNDS + 1):
        found = [View(np.vstack(x), np.concatenate(y)) for x, y in zip(known, targets)]
        if turn == ROUNDS or free.sum() < 4 * SUREST:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            rows = np.flatnonzero(free)
            order = rows[np.argsort(found[teacher].logit(unlabelled[teacher][rows]))]
            chosen = np.concatenate([order[-good:], order[:max(1, SUREST - good)]])
            known[pupil].append(unlabelled[pupil][chosen])
            targets[pupil].append((np.arange(len(chosen)) < good).astype(float))
            free[chosen] = False
    logits = np.stack([v.logit(x[aside]) for v, x in zip(found, labelled)], axis=1)
    return found, fit_logistic(np.clip(logits, -10, 10), target[aside], ridge=0.1)


def quality_scores(documents: DataFrame, labelled: DataFrame, sample_rows: int = 5_000, carried: list[str] = ()) -> DataFrame:
    """doc_id, text_score, page_score and quality (0 to 1, higher: better) of every row of documents.

    documents holds doc_id, text, lang and source; labelled(doc_id, quality) names the rows to learn from. At
    most `sample_rows` labelled and as many unlabelled rows, chosen by a hash of doc_id, are learned from; every
    row is scored on its whole text. Nulls count as empty. Without labels of both kinds all scores are 1.
    Columns named in `carried` follow; others are ignored.
    """
    base = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            *[F.col(c).cast("string").alias(c) for c in ("lang", "source")], *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(carried)])
    known = labelled.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    draw, ids = F.xxhash64("doc_id"), base.select("doc_id").where("doc_id IS NOT NULL")
    chosen = known.orderBy(draw).limit(sample_rows).unionByName(
        ids.join(known, "doc_id", "left_anti").distinct().orderBy(draw).limit(sample_rows).withColumn("quality", F.lit(-1)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_BATCH):
            text, page = views(batch)
            yield pa.record_batch({"quality": batch["quality"], "text": [x.tobytes() for x in text], "page": [x.tobytes() for x in page]})

    sample = base.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id").mapInArrow(  # at most 2 * sample_rows
        features, "quality int, text binary, page binary").toArrow().to_pandas()
    rows = [np.array([np.frombuffer(x) for x in sample[c]]) for c in ("text", "page")]
    target = sample["quality"].to_numpy(float)
    has = target >= 0
    model = None
    if min((target == 0).sum(), (target == 1).sum()) >= 10:
        model = documents.sparkSession.sparkContext.broadcast(co_train([x[has] for x in rows], target[has], [x[~has] for x in rows]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SMALL_BATCH):
            out = np.ones((3, batch.num_rows))
            if model is not None:
                found, weights = model.value
                logits = np.stack([v.logit(x) for v, x in zip(found, views(batch))], axis=1)
                out = np.vstack([chance(logits).T, chance(np.clip(logits, -10, 10) @ weights[:-1] + weights[-1])])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_score": out[0], "page_score": out[1], "quality": out[2]}
                                  | {f"c{k}": batch[f"c{k}"] for k in range(len(carried))})

    schema = "".join(f", c{k} {documents.schema[c].dataType.simpleString()}" for k, c in enumerate(carried))
    scored = base.mapInArrow(score, "doc_id long, text_score double, page_score double, quality double" + schema)
    return scored.select("doc_id", "text_score", "page_score", "quality", *[F.col(f"c{k}").alias(c) for k, c in enumerate(carried)])
