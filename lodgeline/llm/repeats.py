"""Finding keys that occur more than once among very many rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgeline.llm.words import mixed

PLACE_SCHEMA = "key long, doc long, place long"


def places(keys: np.ndarray, docs: np.ndarray, place: np.ndarray, spare_first: bool = False) -> pa.RecordBatch:
    """Rows of PLACE_SCHEMA for one batch of texts, combined before they travel.

    A key seen twice in the batch is known to repeat, which the lowest bit of `place` then says. Only its first
    row keeps the key, for the sake of other batches; the rest get keys of their own. However often a key
    occurs, one row of a batch meets the others.

    With spare_first, that row is the earliest by doc and place, and the bit marks the later ones only.
    """
    if spare_first:
        order = np.lexsort((place, docs))
        keys, docs, place = keys[order], docs[order], place[order]
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = first[inverse] != np.arange(len(keys))
    own = mixed(docs.astype(np.uint64) * np.uint64(31) + place.astype(np.uint64)) >> np.uint64(44)  # small: it packs well
    known = counts[inverse] > 1
    if spare_first:
        known = (docs != docs[first][inverse]) | (place != place[first][inverse])
    rows = pa.record_batch({"key": np.where(later, own, keys).view(np.int64), "doc": docs, "place": place.astype(np.int64) << 1 | known})
    return rows.filter(pa.array(known | ~later)) if spare_first else rows  # rows alike in doc and place are one occurrence


def _found(rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch({"doc": rows["doc"], "place": rows["place"].to_numpy() >> 1})


def _repeating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, same = None, False  # the last row so far, and whether its key equals the one before it
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        keys = rows["key"].to_numpy()
        equal = keys[1:] == keys[:-1]
        known = rows["place"].to_numpy()[:-1] & 1 == 1
        keep = known | equal | np.concatenate([[same], equal])[:len(equal)]
        yield _found(rows.slice(0, len(equal)).filter(pa.array(keep)))
        held, same = rows.slice(len(equal)), bool(equal[-1]) if len(equal) else same
    if held is not None and (same or held["place"][0].as_py() & 1):
        yield _found(held)


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the last key so far, with doc and place of its earliest row
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, place = (batch[c].to_numpy() for c in ("key", "doc", "place"))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first_doc, first_place, run = doc[new], place[new] >> 1, np.cumsum(new) - 1
        if held is not None and held[0] == key[0]:
            first_doc[0], first_place[0] = held[1:]
        held = key[-1], first_doc[-1], first_place[-1]
        later = (place & 1 == 1) | (doc != first_doc[run]) | (place >> 1 != first_place[run])
        yield _found(batch.filter(pa.array(later)))


def repeated_places(rows: DataFrame, spare_first: bool = False) -> DataFrame:
    """doc and place of the rows of PLACE_SCHEMA whose key occurs elsewhere too; with spare_first, only where it occurs earlier."""
    if spare_first:
        return rows.repartition("key").sortWithinPartitions("key", "doc", "place").mapInArrow(_later, "doc long, place long")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_repeating, "doc long, place long")


def runs(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by key, in tables that end where a key does, with the bounds of each key's rows."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        keys = rows[key].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        held = rows.slice(int(cuts[-1]))  # the last key may go on in the next batch
        if len(cuts) > 1:
            yield rows.slice(0, int(cuts[-1])).combine_chunks(), cuts
    if held is not None:
        yield held.combine_chunks(), np.array([0, held.num_rows])
