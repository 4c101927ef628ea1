"""The corpus pipeline and each of its stages, on small made-up tables with nulls, copies and extra columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeline.session import share_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = list("abcdefghijklmnopqrstuvwxyz")


def sentence(seed: int, size: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(LETTERS, 6)) for _ in range(size))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Texts in capitals are labelled as bad."""
    share_package(spark)
    passage, copy = sentence(900, 60), sentence(901, 50)
    rows = [(k, sentence(k, 60).upper() if k % 4 == 0 else sentence(k, 60), "en", "web", 1) for k in range(200)]
    rows += [(1001, f"{sentence(801, 90)}\n{passage} end", "en", "web", 1), (1002, f"{sentence(802, 90)}\n{passage} stop", None, "web", None),
             (1003, copy, "en", None, 1), (1005, copy, "en", "web", 1), (1005, copy, "en", "web", 1),
             (1006, None, None, None, None), (1007, "", "en", "web", 0), (None, sentence(803, 40), "en", "web", 1), (1009, sentence(804, 5000), "en", "web", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 != 0), 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_sequences_hold_every_kept_document_once(spark, root):
    packed = corpus_pipeline.run(spark, root).toPandas()
    ids = set(packed["doc_id"].dropna().astype(int))
    assert not ids & {k for k in range(200) if k % 4 == 0}
    assert {k for k in range(200) if k % 4} <= ids and {1001, 1002, 1003, 1009} <= ids
    # The copy's only line goes; of all texts that are then empty, one stays, with its end alone.
    assert packed[packed["doc_id"].isin([1005, 1006, 1007])]["length"].tolist() == [1]
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packed[packed["doc_id"] == 1009]["length"].sum() > 2048


def test_a_repeated_passage_stays_in_the_first_document(spark, root):
    found = corpus_pipeline.drop_repeated_passages(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    holders = [r.doc_id for r in found.where(F.col("text").contains(sentence(900, 60))).collect()]
    assert holders == [1001]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_extra_columns_and_empty_tables(spark, root, name, stage):
    documents = spark.read.parquet(f"{root}/documents.parquet").where("doc_id IS NULL OR doc_id > 1000")
    odd = documents.withColumns({c: F.lit(1) for c in ("key", "doc", "place", "twin", "quality", "length", "fingerprint", "component_id")})
    found = stage(spark, odd, root)
    assert 0 < found.count()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == documents.columns and found.count() <= documents.count()
    assert stage(spark, odd.limit(0), root).count() == 0
