"""Near-duplicate documents by SimHash fingerprints, found through an index of byte positions.

Fingerprints of 64 bits that differ in at most three bits share at least five of their eight bytes, and so at
least three in one half. The inverted index lists fingerprints by three bytes of a half together with their
positions. Within a list, the shared positional bytes of pairs are tallied; pairs that reach the guaranteed
five are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.repeats import runs
from lodgeline.llm.words import slices, text_twin
from lodgeline.operators.graph import connected_components
from lodgeline.sources.sinks import materialize

SEED = 42


def fingerprint(words: list[bytes], shingle: int) -> int:
    """Bit by bit the majority over the hashes of all shingles, as a signed 64-bit number; ties give 0."""
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, twin (a hash of the text) and the fingerprint (long) of the lower-cased words of every text; no words give 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            found = [fingerprint((text or b"").lower().split(), shingle) for text in texts]
            yield pa.record_batch({"doc_id": batch["doc_id"], "twin": batch["twin"], "fingerprint": pa.array(found, pa.int64())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_twin().alias("twin")).mapInArrow(
        run, "doc_id long, twin int, fingerprint long")


def links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints that join all within `distance` bits of each other, by a search
    that meets every fingerprint once: no more links than fingerprints, however many pairs are close."""
    rest, found = prints, []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            other = rest ^ here
            shared = (other.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - distance) & (np.bitwise_count(other) <= distance)
            if near.any():
                found += [(here, x) for x in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return found


def _links_of_lists(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in runs(batches):
            prints, found = rows["fingerprint"].to_numpy().view(np.uint64), []
            for k in np.flatnonzero(np.diff(cuts) > 1):
                found += links(np.unique(prints[cuts[k]:cuts[k + 1]]), distance)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"u": pairs[:, 0], "v": pairs[:, 1]})

    return run


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits), component_id and twin (a hash of the text) of every row of documents.

    Fingerprints that differ in at most `distance` (0 to 3) bits are linked; component_id is the smallest
    doc_id that links reach. Null texts and texts without words share the fingerprint zero. Copies meet as one
    fingerprint, so only different fingerprints are ever compared. A null doc_id never names a component.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the index guarantees shared bytes for up to 3 differing bits")
    found = materialize(fingerprints(documents, shingle), "fingerprints")
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    masks = [sum(0xFF << 8 * b for b in bytes_) for half in (range(4), range(4, 8)) for bytes_ in combinations(half, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = first.select("fingerprint", F.explode(F.array(
        *[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])).alias("key"))
    edges = (lists.select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links_of_lists(distance), "u long, v long"))
    parts = connected_components(edges).select(F.col("node").alias("fingerprint"), "component")
    labelled = first.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return (found.join(labelled.join(ids, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "twin"))


def first_of_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of documents with one row for each group of near copies: that with the smallest doc_id, a null
    one only if no other has an id. All columns stay."""
    groups = near_duplicates(documents, shingle, distance)
    key = F.coalesce("component_id", F.conv("fingerprint", 16, -10).cast("long"))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "twin")
    first = groups.groupBy(F.col("component_id").isNull(), key).agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("__first"), F.col("first.twin").alias("__twin")).distinct()
    kept = documents.withColumn("__text", text_twin())
    kept = kept.join(first, F.col("doc_id").cast("long").eqNullSafe(F.col("__first")) & (F.col("__text") == F.col("__twin")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).drop("__text")
