"""Training sequences from raw documents: filter by quality, drop repeated lines, near copies and repeated
passages, then pack what is left.

Each stage takes (spark, docs, root): the documents that the stage before kept, and the folder of tables. All
but the last return the columns of documents, with texts as the stage leaves them and n_chars to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm import line_dedup, packing, quality_classifier, simhash, substring_dedup, tokenize
from lodgeline.llm.queries import read
from lodgeline.sources.sinks import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the content and page classifiers together don't reject."""
    scores = quality_classifier.quality_scores(docs, read(spark, root, "labels"), carried=["text", "lang", "source", "n_chars"])
    return scores.where("quality >= 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has, up to two edits or one word in about twenty."""
    return _documents(line_dedup.remove_repeated_lines(docs, edits=2, carried=["lang", "source"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_groups(docs, shingle=3, distance=3).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the passages of 35 or more words that occur earlier too; the first copy stays."""
    return _documents(substring_dedup.remove_repeated_passages(docs, window=35, keep_layout=True, carried=["lang", "source"], keep_first=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in sequences of 2048."""
    return packing.pack_documents(docs, tokenize.read_tokenizer(tokenize.tokenizer_path()), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below root; each result is written and read again for the next."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
