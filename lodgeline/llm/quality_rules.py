"""Quality rules: simple counts of every text, and robust outliers among texts of one language and source.

For each language and source, the minimum covariance determinant picks the most compact part of the texts'
transformed statistics: starting from medians, each step keeps the nearest rows and takes their mean and
covariance anew. Texts far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.words import mixed, positions, slices, window_hashes, word_codes, word_hashes
from lodgeline.sources.sinks import materialize

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Transformed statistics: rates per word, drawn towards typical values in short texts, and the least spread
# that each is given, so that a group of flawless texts doesn't reject the slightest flaw.
PRIOR_WORDS = 50
STATISTICS = {
    "x0": (f"(word_chars + 6 * {PRIOR_WORDS}) / (n_words + {PRIOR_WORDS})", 0.12),
    "x1": (f"n_symbols / (n_words + {PRIOR_WORDS})", 0.02),
    "x2": (f"sqrt(n_dup_lines / (n_words + {PRIOR_WORDS}))", 0.05),
    "x3": (f"n_repeat_words / (n_words + {PRIOR_WORDS})", 0.04),
}
NAMES = list(STATISTICS)
MEDIAN_CHI2 = 3.357  # median of the chi-squared distribution with four degrees of freedom


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """COUNTS of each text: words, their characters and symbols, repeated lines, and words in repeated runs of five."""
    texts = pc.fill_null(texts, "")
    codes, counts, words = word_codes(texts)
    owner, place = positions(counts)
    plain = words.cast(pa.binary()).to_pylist()
    symbols = np.fromiter((len(w) - len(w.translate(None, SYMBOLS)) for w in plain), np.int64, len(plain))
    summed = lambda values: np.bincount(owner, values[codes], len(counts)).astype(np.int64)

    runs = window_hashes(word_hashes(words)[codes], 5)
    at = np.flatnonzero(place[:len(runs)] + 5 <= counts[owner[:len(runs)]])
    _, inverse, times = np.unique(runs[at] ^ mixed(owner[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    again = at[times[inverse] > 1]
    np.add.at(edges, again, 1)
    np.add.at(edges, again + 5, -1)

    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
    line, text = coded.indices.to_numpy(), np.repeat(np.arange(len(counts)), lines.value_lengths().to_numpy())
    line, text = line[full[line]], text[full[line]]
    kinds = np.unique(text * (len(full) + 1) + line) // (len(full) + 1)
    repeated = np.bincount(text, minlength=len(counts)) - np.bincount(kinds, minlength=len(counts))
    return dict(zip(COUNTS, (counts, summed(pc.utf8_length(words).to_numpy()), summed(symbols), repeated,
                             np.bincount(owner, np.cumsum(edges)[:-1] > 0, len(counts)).astype(np.int64))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = text_counts(batch["text"])
        yield pa.record_batch({c: batch[c] for c in ("doc_id", "lang", "source")} | {c: found[c].astype(np.int64) for c in COUNTS})


def _inverse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Covariances of groups to the upper half of their inverses; one row for each group."""
    for groups in batches:
        rows = []
        for row in groups.to_dict("records"):
            full = np.array([[row[f"c{min(a, b)}{max(a, b)}"] for b in range(4)] for a in range(4)], float)
            inverse = np.linalg.inv(np.nan_to_num(full) + np.diag([s ** 2 for _, s in STATISTICS.values()]))
            rows.append({"lang": row["lang"], "origin": row["origin"]} | {f"m{a}": row[f"m{a}"] for a in range(4)}
                        | {f"i{a}{b}": inverse[a, b] * (1 if a == b else 2) for a in range(4) for b in range(a, 4)})
        yield pd.DataFrame(rows)


HALF = [(a, b) for a in range(4) for b in range(a, 4)]
GROUP_SCHEMA = ", ".join(["lang string", "origin string", *[f"m{a} double" for a in range(4)], *[f"i{a}{b} double" for a, b in HALF]])


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """rows with their squared Mahalanobis distance d from their group's estimate."""
    apart = " + ".join(f"i{a}{b} * (x{a} - m{a}) * (x{b} - m{b})" for a, b in HALF)
    return rows.join(groups, ["lang", "origin"]).withColumn("d", F.expr(apart)).drop(*[f"m{a}" for a in range(4)], *[f"i{a}{b}" for a, b in HALF])


def compact_estimates(rows: DataFrame, share: float = 0.7, steps: int = 4) -> DataFrame:
    """For each lang and origin the mean and inverse covariance of its most compact `share` of rows, with
    the scale s that makes the median squared distance that of normal data."""
    by = rows.groupBy("lang", "origin")
    middle = by.agg(*[F.percentile_approx(x, 0.5).cast("double").alias(f"m{a}") for a, x in enumerate(NAMES)],
                    *[F.lit(0.0).alias(f"c{a}{b}") for a, b in HALF])
    groups = materialize(middle.mapInPandas(_inverse, GROUP_SCHEMA), "estimates")
    for _ in range(steps):
        near = _distances(rows, groups)
        edge = near.groupBy("lang", "origin").agg(F.percentile_approx("d", share).alias("edge"))
        kept = near.join(edge, ["lang", "origin"]).where("d <= edge").groupBy("lang", "origin").agg(
            *[F.avg(x).alias(f"m{a}") for a, x in enumerate(NAMES)],
            *[F.covar_pop(f"x{a}", f"x{b}").alias(f"c{a}{b}") for a, b in HALF])
        groups = materialize(kept.mapInPandas(_inverse, GROUP_SCHEMA), "estimates")
    scale = _distances(rows, groups).groupBy("lang", "origin").agg(
        F.greatest(F.percentile_approx("d", 0.5) / MEDIAN_CHI2, F.lit(1.0)).alias("s"))
    return groups.join(scale, ["lang", "origin"])


def quality_verdicts(documents: DataFrame, limit: float = 30.0, least_rows: int = 100) -> DataFrame:
    """doc_id, COUNTS, base_failed, distance and kept of every row of documents.

    base_failed: fewer than 10 words, or over a fifth of them in runs of five that occur again in the text.
    kept: not base_failed, and a squared distance of at most `limit`. Sources with fewer than `least_rows`
    texts in a language are judged together. Null texts have no words; null languages and sources count as one
    value each. Every text with words takes part in the estimates.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    counted = materialize(source.mapInArrow(_count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)), "text-counts")
    sizes = counted.groupBy("lang", "source").agg(F.count("*").alias("rows"))
    rows = counted.join(sizes, ["lang", "source"]).withColumn("origin", F.when(F.col("rows") >= least_rows, F.concat(F.lit("="), "source")).otherwise("")).withColumns(
        {x: F.expr(e) for x, (e, _) in STATISTICS.items()})
    estimates = compact_estimates(rows.where("n_words > 0"))
    judged = rows.join(estimates, ["lang", "origin"], "left")
    apart = " + ".join(f"i{a}{b} * (x{a} - m{a}) * (x{b} - m{b})" for a, b in HALF)
    return judged.withColumn("distance", F.expr(f"({apart}) / s")).withColumn(
        "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))).alias("kept"), "distance")
