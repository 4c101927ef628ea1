"""Encoding texts to token ids and back with a tokenizer file's own merges."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.merge_automaton import decode, text_encoder, token_labels
from lodgeline.llm.words import slices

SMALL_BATCH = 1 << 20  # encoding and decoding take turns in one task, so each holds less at a time


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's text. It is read once where the job starts and travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit numbers) of every row's whole text; null counts as empty.

    Equal to encoding without special tokens around the text; added tokens that occur in it keep their ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        for batch in slices(batches, limit=SMALL_BATCH):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(encoder.encode_batch(batch["text"]), pa.binary())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and the text that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = token_labels(shared.value)
        for batch in slices(batches, "ids", SMALL_BATCH):
            texts = [decode(x, labels) for x in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
