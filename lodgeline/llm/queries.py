"""The operators applied to a folder of tables, with digests in place of long results."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm import chat_windows, conversation_repair, line_dedup, packing, phrase_mining, quality_classifier, quality_rules, simhash, substring_dedup, tokenize, toxicity, vector_search
from lodgeline.session import share_package
from lodgeline.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(table_path(root, name))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, in passages of 35 words, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(read(spark, root, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, distance=3).select("doc_id", "fingerprint", "component_id")


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokenizer = tokenize.read_tokenizer(tokenize.tokenizer_path(folder=tokenizer_dir))
    coded = tokenize.decode_ids(tokenize.encode_texts(read(spark, root, "documents"), tokenizer), tokenizer)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    tokenizer = tokenize.read_tokenizer(tokenize.tokenizer_path(folder=tokenizer_dir))
    pieces = packing.token_pieces(read(spark, root, "documents"), tokenizer, capacity=2048)
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = toxicity.toxicity_scores(documents, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by inner product of components in steps of 1/64."""
    rows = read(spark, root, "embeddings").where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    steps = rows.select("vec_id", F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return vector_search.exact_neighbours(steps, F.col("vec_id") % 20 == 0, k=20)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    found = quality_rules.quality_verdicts(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document repeat an earlier line, up to two edits or one word in about twenty, and a digest of the rest."""
    found = line_dedup.remove_repeated_lines(read(spark, root, "documents"), edits=2)
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its content and by its page, learned from the labels of three quarters."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = quality_classifier.quality_scores(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out))
    return scores.withColumn("held_out", held_out).withColumn("kept", F.col("quality") >= 0.5)


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What the training windows of each conversation hold, read back from their text: digests of its turns and of all
    text to learn from."""
    windows = chat_windows.format_windows(conversations, tokenize.read_tokenizer(tokenize.tokenizer_path(folder=tokenizer_dir)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        held = None  # the conversation being read

        def result() -> tuple:
            return *held[:2], held[2].hexdigest(), held[3], held[4].hexdigest(), held[5]

        for batch in batches:
            done = []
            for w in batch.to_pylist():
                if held is None or held[0] != w["conv_id"]:
                    done += [result()] if held else []
                    held = [w["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = chat_windows.new_turns(w["text"], w["new_from"])
                for k, (role, text) in enumerate(turns):
                    goes_on = k == 0 and w["continued"]
                    ends = k < len(turns) - 1 or w["text"].endswith(chat_windows.CLOSE)
                    held[1] += not goes_on
                    held[2].update((("" if goes_on else role + "\n") + text + ("\n" if ends else "")).encode())
                for span in w["loss"]:
                    text = chat_windows.unescape(w["text"][span["start"]:span["end"]])
                    held[3] += len(text)
                    held[4].update(text.encode())
                held[5] += len(w["text"])
            yield pa.Table.from_pylist([dict(zip(names, r)) for r in done], schema).combine_chunks().to_batches()[0] if done else pa.RecordBatch.from_pylist([], schema)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, result()))], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (windows.select("conv_id", "window", "text", "new_from", "continued", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that repair it, and a digest of the repaired turns."""
    findings, turns = conversation_repair.repair_conversations(conversations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, turn in zip(batch["conv_id"].to_pylist(), batch["turn"].to_pylist()):
                if digest is None or conv != current:
                    if digest:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256(turn.encode())
                else:
                    digest.update(b"\n" + turn.encode())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})
        if digest:
            yield pa.record_batch({"id": pa.array([current], pa.int64()), "repaired_sha256": pa.array([digest.hexdigest()])})

    hashed = (turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("turn")).repartition("conv_id")
              .sortWithinPartitions("conv_id", "place").mapInArrow(run, "id long, repaired_sha256 string"))
    return (findings.join(hashed, findings["conv_id"].eqNullSafe(hashed["id"]), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most remarkably."""
    return phrase_mining.collocations(read(spark, root, "documents"))
