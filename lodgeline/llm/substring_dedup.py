"""Removing passages that occur more than once, found by difference-cover anchors.

Of every text, only the word windows that start at cover positions (modulo a period) are hashed. The cover
holds a pair of positions for every difference, so two occurrences of a long passage always have an anchor
at the same distance from their starts. Anchors that occur once are dropped; around the others the match is
extended to every window of full length, and those windows are compared in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.repeats import PLACE_SCHEMA, places, repeated_places
from lodgeline.llm.words import carried_columns, carried_schema, positions, slices, window_hashes, with_row_key, word_codes, word_hashes

# Perfect difference sets: every difference modulo the period occurs between two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}
WORD_WITH_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def cover_for(window: int) -> tuple[int, list[int]]:
    """The longest period that leaves anchors of at least two fifths of the window."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)
    return period, COVERS[period]


def _anchor_rows(window: int):
    period, cover = cover_for(window)
    length = window - period + 1
    covered = np.isin(np.arange(period), cover)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, counts, words = word_codes(batch["text"])
            owner, place = positions(counts)
            hashes = window_hashes(word_hashes(words)[codes], length)
            at = np.flatnonzero(covered[place % period] & (place + length <= counts[owner]) & (counts[owner] >= window))
            yield places(hashes[at], batch["doc"].to_numpy()[owner[at]], place[at])

    return run


def _window_rows(window: int, keep_first: bool):
    period = cover_for(window)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, counts, words = word_codes(batch["text"])
            owner, place = positions(counts)
            hashes = window_hashes(word_hashes(words)[codes], window)
            # Windows that hold a repeated anchor: they start up to period - 1 words before it.
            starts = np.cumsum(counts) - counts
            text = np.repeat(np.arange(len(counts)), batch["places"].value_lengths().to_numpy())
            marks = batch["places"].flatten().to_numpy()
            inside = marks < counts[text]  # another text with the same doc_id may be longer
            marks = marks[inside] + starts[text[inside]]
            edges = np.zeros(len(place) + 1, np.int64)
            np.add.at(edges, np.maximum(marks - period + 1, starts[owner[marks]]), 1)
            np.add.at(edges, marks + 1, -1)
            at = np.flatnonzero((np.cumsum(edges)[:-1] > 0) & (place + window <= counts[owner]))
            twin = batch["twin"].to_numpy().astype(np.int64)[owner[at]]
            yield places(hashes[at], batch["doc"].to_numpy()[owner[at]], twin << 32 | place[at], keep_first)

    return run


def _cut(window: int, keep_layout: bool, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, totals, removed = [], [], []
            for text, twin, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["twin"].to_pylist(), batch["places"]):
                words = text.split()
                totals.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = found.values.to_numpy()
                    at = np.unique(at[at >> 32 == twin] & 0xFFFFFFFF)
                    edges[at] += 1
                    edges[at + window] -= 1
                    stay = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
                    removed.append(len(words) - len(stay))
                    if keep_layout:
                        words = WORD_WITH_SPACE.findall(text)
                    text = (b"" if keep_layout else b" ").join([words[k] for k in stay])
                else:
                    removed.append(0)
                    text = text if keep_layout else b" ".join(words)
                kept.append(text)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "twin": batch["twin"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": np.array(totals, np.int64), "n_removed": np.array(removed, np.int64)} | carried_columns(batch, carried))

    return run


def remove_repeated_passages(documents: DataFrame, window: int = 35, keep_layout: bool = False, carried: list[str] = (), keep_first: bool = False) -> DataFrame:
    """doc_id, twin, text, n_words and n_removed of every row of documents.

    A word goes if a window of `window` words covers it whose word sequence also starts anywhere else, in the
    same text or another; all windows are judged on the input, so no occurrence of a repeated passage stays.
    With keep_first, only windows go whose sequence also starts earlier: at a smaller doc_id (texts without one have
    places by hash), or further up in the same text. Each passage then stays once; text that repeats itself over and
    over shrinks to one turn. Rows equal in doc_id and text are treated alike. The text that stays is joined by single spaces, or keeps its white space (keep_layout). Null and short
    texts have no window and lose nothing. `twin` is a hash of the input text; it tells rows apart that share
    a doc_id. Columns named in `carried` follow; others are ignored. Windows are compared by 64-bit hashes.

    Two narrow shuffles carry hashes and places, one carries the texts, read by both joins.
    """
    rows = with_row_key(documents, carried)
    placed = rows.repartition("doc")
    for_doc = lambda found: found.groupBy("doc").agg(F.collect_list("place").alias("places"))
    anchors = repeated_places(rows.select("text", "doc").mapInArrow(_anchor_rows(window), PLACE_SCHEMA))
    windows = placed.join(for_doc(anchors), "doc")
    found = repeated_places(windows.mapInArrow(_window_rows(window, keep_first), PLACE_SCHEMA), keep_first)
    return (placed.join(for_doc(found), "doc", "left")
            .mapInArrow(_cut(window, keep_layout, list(carried)), "doc_id long, twin int, text string, n_words long, n_removed long" + carried_schema(documents, carried)))
