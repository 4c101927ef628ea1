"""Words of texts as arrays: runs of anything but ASCII white space, split and hashed batch by batch."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
# Odd multiplier of the rolling hash over word hashes, modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def with_row_key(documents: DataFrame, carried: list[str] = ()) -> DataFrame:
    """doc_id and text with a key for the row: `doc`, the id (or a hash of the text, where it is null), and
    `twin`, a 30-bit hash of the text that tells apart rows with one doc_id. Rows equal in both columns count
    as two places of one document. Carried columns come along as c0, c1 and so on."""
    extra = [F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(carried)]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *extra).select(
        "doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("doc"), text_twin().alias("twin"), *[f"c{k}" for k in range(len(extra))])


def text_twin() -> Column:
    return F.hash(F.coalesce("text", F.lit(""))).bitwiseAND((1 << 30) - 1)


def carried_schema(documents: DataFrame, carried: list[str]) -> str:
    return "".join(f", `{name}` {documents.schema[name].dataType.simpleString()}" for name in carried)


def carried_columns(batch: pa.RecordBatch, carried: list[str]) -> dict[str, pa.Array]:
    return {name: batch[f"c{k}"] for k, name in enumerate(carried)}


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        if batch.num_rows:
            filled = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) // limit
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give freed memory back to the system. Spark's Python workers live on after a task, and keep it otherwise."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError, TypeError):
        pass  # another C library, which has no such call


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For all words of the texts in a row their index in a dictionary of distinct words, the number of words
    of each text, and the dictionary. A null text has no words."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, ends = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    coded = flat.filter(full).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), np.diff(before[ends]), coded.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    """The 64-bit XXH64 hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys evenly, one to one."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` word hashes, by its start."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    powers = np.full(len(hashes), BASE)
    powers[0] = 1
    back = np.full(len(hashes), BASE_INVERSE)
    back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers))])
    return mixed((sums[length:] - sums[:-length]) * np.cumprod(back)[:len(hashes) - length + 1])


def positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word in a row of texts: the number of its text, and its place there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
