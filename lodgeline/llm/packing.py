"""Packing tokenized documents into sequences of fixed length with as few sequences as possible.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its smallest piece gives
way to two unpacked pieces if they fill the widened gap more tightly. What a sequence is made of depends only
on lengths, so the plan is drawn up on the number of pieces of each length (at most `capacity` numbers), and
one entry of the plan stands for all sequences made alike. Pieces then take their places by their rank among
pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.merge_automaton import WORD_PATTERN, byte_letters
from lodgeline.llm.words import slices
from lodgeline.sources.sinks import materialize


@lru_cache(maxsize=2)
def fast_encoding(tokenizer: str) -> tiktoken.Encoding:
    """A compiled encoder over the vocabulary of a byte-level tokenizer file (its JSON text)."""
    import json

    spec, letters = json.loads(tokenizer), byte_letters()
    added = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("packing", pat_str=WORD_PATTERN.pattern, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids, slice and nth: every text's ids and an end id, whole or, if longer
    than capacity, cut into pieces of capacity of which the first may be shorter.

    ids are little-endian unsigned 32-bit numbers. nth counts pieces of equal length within a slice, which is
    what one task reads; both are only fixed once the rows are written.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen = fast_encoding(shared.value), Counter()
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32(end)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes(), seen[stop - start]))
                    seen[stop - start] += 1
            yield pa.record_batch(dict(zip(("doc_id", "piece", "start", "length", "ids", "nth"), [
                pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))])))

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, nth long")
            .withColumn("slice", F.spark_partition_id()))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Best-two-fit over counts[length]: entries (number of sequences, lengths in each)."""
    left, capacity, plan = counts.copy(), len(counts) - 1, []

    def below() -> np.ndarray:
        """For every size the longest length left that fits into it."""
        return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))

    while left.any():
        gap, lengths = capacity, []
        while gap and (longest := int(below()[gap])):
            left[longest] -= 1
            lengths.append(longest)
            gap -= longest
        if gap and len(lengths) > 1:
            smallest = lengths[-1]
            room = gap + smallest
            fits = below()
            first = np.flatnonzero(left[:room + 1] > 0)
            second = fits[room - first]
            # Two pieces of one length need two to be left; else the next shorter one is second.
            lone = (second == first) & (left[first] < 2)
            second = np.where(lone, fits[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                left[smallest] += 1
                lengths[-1:] = [int(first[best]), int(second[best])]
                left[lengths[-2]] -= 1
                left[lengths[-1]] -= 1
        # The same choices hold as long as all the lengths used last.
        used = Counter(lengths)
        more = min(int(left[k]) // n for k, n in used.items())
        for k, n in used.items():
            left[k] -= more * n
        plan.append((more + 1, lengths))
    return plan


def places_by_length(plan: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of ranks: first rank, first sequence and offset there; ranks go on by sequence."""
    runs, ranks, sequence = {}, Counter(), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {k: tuple(np.array(v, np.int64).T) for k, v in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with sequence_id and offset. `pieces` holds length, slice and nth as token_pieces gives them."""
    pieces = materialize(pieces, "pieces")
    sizes = materialize(pieces.groupBy("length", "slice").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(places_by_length(plan_sequences(counts)))

    # Ranks before a slice: one running sum for each length, over slices and not rows.
    before = sizes.selectExpr("length", "slice", "sum(n) OVER (PARTITION BY length ORDER BY slice) - n AS before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["before"].to_numpy() + batch["nth"].to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for k in np.unique(length):
                first, start, at = places.value[int(k)]
                mine = np.flatnonzero(length == k)
                entry = np.searchsorted(first, rank[mine], "right") - 1
                sequence[mine] = start[entry] + rank[mine] - first[entry]
                offset[mine] = at[entry]
            kept = {c: batch[c] for c in batch.schema.names if c not in ("slice", "nth", "before")}
            yield pa.record_batch(kept | {"sequence_id": sequence, "offset": offset})

    joined = pieces.join(before, ["length", "slice"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("slice", "nth", "before"))
    return joined.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids, sequence_id and offset for every piece of every row of documents.

    A null text counts as empty and still takes its end id. Only texts longer than capacity are cut. Rows with
    the same or a null doc_id are packed like any others.
    """
    return pack_pieces(token_pieces(documents, tokenizer, capacity, end), capacity)
