"""Phrases whose words stand together far more often than chance, mined in shards.

A hash deals phrases to shards, so one shard holds every use of a phrase, is mined at the full support and knows the
phrase's count in all texts. Shards made of texts would each hold a share of the support only; in a large corpus that is a
single use, and they would find nearly everything.

Words and pairs of words are mined first. Longer phrases are dealt out only where all pairs in them are frequent.

Phrases are dealt out as 64-bit keys, each with a text that has the phrase. What the shards find is united and spelled from
those texts, which are few: of all texts with a phrase, the one with the lowest hash is taken. Where texts are searched,
the found phrases are known by a bit table of bounded size. It lets every one of them through; some others may pass too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.words import BASE, mixed, release_memory, slices, word_hashes
from lodgeline.session import share_package
from lodgeline.sources.sinks import materialize

BREAKS = r".,;:!?\n\x0B\f\r"
TEXT_WORDS = 800_000  # of texts whose phrases are counted together before they are dealt out
# Shards to mine: as many as keep a cluster busy, and more where they would hold too many phrases for one task.
SHARDS, SHARD_WORDS = 256, 4_000_000
# The bit table: each key sets two bits in one of 256 blocks, which hold up to 2^20 bits each (32 MB in all).
BLOCKS, BLOCK_BITS = 256, 20
Keep = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct value the place of its first use and the number of uses, and the value's number at every place."""
    order = np.argsort(values, kind="stable")
    new = np.diff(values[order]) != 0
    cuts = np.concatenate([[0], np.flatnonzero(new) + 1])[:len(values)]
    inverse = np.zeros(len(values), np.int32)
    inverse[order[1:]] = np.cumsum(new, dtype=np.int32)
    return order[cuts], inverse, np.diff(cuts, append=len(values))


def grouped_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same without sorting, for values not much higher than their number."""
    counts = np.bincount(values)
    found = np.flatnonzero(counts)
    number = np.zeros(len(counts), np.int32)
    number[found] = np.arange(len(found))
    inverse, first = number[values], np.zeros(len(found), np.int64)
    first[inverse[::-1]] = np.arange(len(values) - 1, -1, -1, dtype=np.int32)
    return first, inverse, counts[found]


class Words:
    """Words of many texts in a row. `code` numbers the words in `words`, -1 between pieces; `lang` numbers `langs`; `place`
    is the hash of the text."""

    def __init__(self, words: list[pa.Array], langs: list[np.ndarray], places: list[np.ndarray], names: list[str]):
        coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
        words.clear()
        self.words, self.langs, self.lang, self.place = coded.dictionary, names, np.concatenate(langs), np.concatenate(places)
        stop = pc.is_in(self.words, pa.array(["", "."])).to_numpy(zero_copy_only=False)
        self.code = np.where(stop[coded.indices.to_numpy()], -1, coded.indices.to_numpy()).astype(np.int32)

    def phrases(self, longest: int, keep: Keep) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1: the length, and a place, the count and a 64-bit key of every phrase kept.

        keep(length, counts, keys, langs) chooses among the phrases of one length."""
        place = np.flatnonzero(self.code >= 0).astype(np.int32)
        names = word_hashes(pa.array(self.langs, pa.string()))
        keys_of_words = np.concatenate([word_hashes(self.words.slice(k, 1 << 15)) for k in range(0, len(self.words), 1 << 15)])
        number, shorter = np.full(len(self.code) + longest, -1, np.int32), None
        for length in range(1, longest + 1):
            last = self.code[place + length - 1]
            before = self.lang[place] if length == 1 else number[place]
            both = before.astype(np.int64)
            both *= len(self.words)
            both += last
            first, inverse, counts = (grouped_words if length == 1 else grouped)(both)
            del both
            at = place[first]
            keys = mixed((names[self.lang[at]] if length == 1 else shorter[before[first]]) * BASE + keys_of_words[last[first]])
            kept = keep(length, counts, keys, self.lang[at])
            yield length, at[kept], counts[kept], keys[kept]
            if length == longest:
                return
            number[:] = -1
            number[place] = np.where(kept[inverse], inverse, np.int32(-1))
            shorter = keys
            del before, last, inverse
            # A longer phrase starts where a kept one does, if another starts one word on.
            place = place[(number[place] >= 0) & (number[place + 1] >= 0)]
            if not len(place):
                return

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        return pc.binary_join_element_wise(*[self.words.take(pa.array(self.code[at + k])) for k in range(length)], " ")


def gathered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Words]:
    """The texts of one task, about `limit` words at a time."""
    words, langs, places, names, size = [], [], [], {}, 0
    for batch in slices(batches, limit=2 << 20):
        spaced = pc.replace_substring_regex(pc.ascii_lower(batch["text"].cast(pa.string())), f"[{BREAKS}]", " . ")
        split = pc.ascii_split_whitespace(pc.binary_join_element_wise(spaced, ".", " "))
        own = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int32)
        words.append(split.flatten())
        lengths = np.diff(split.offsets.to_numpy())
        langs.append(np.repeat(own, lengths))
        places.append(np.repeat(batch["place"].to_numpy(), lengths))
        size += len(words[-1])
        if size >= limit:
            yield Words(words, langs, places, list(names))
            words, langs, places, names, size = [], [], [], {}, 0
            release_memory()
    if size:
        yield Words(words, langs, places, list(names))
    words.clear()
    release_memory()


def key_bits(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block of each key, and its two bits there."""
    mask = np.uint64((1 << bits) - 1)
    return (keys >> np.uint64(56)).astype(np.int64), (keys & mask).astype(np.int64), (keys >> np.uint64(24) & mask).astype(np.int64)


def bit_table(keys: DataFrame) -> tuple[np.ndarray, int]:
    """Blocks of bits with those of all keys set; larger for more keys, up to 32 MB."""
    bits = min(BLOCK_BITS, max(10, (keys.count() * 16 // BLOCKS).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            block, *places = key_bits(batch["key"].to_numpy().view(np.uint64), bits)
            for number in np.unique(block).tolist():
                table = found.setdefault(number, np.zeros(1 << bits, bool))
                for place in places:
                    table[place[block == number]] = True
        for number, table in found.items():
            yield pa.record_batch({"block": pa.array([number], pa.int32()), "bits": pa.array([np.packbits(table).tobytes()], pa.binary())})

    # A block's keys may lie in several partitions; each holds a few blocks only.
    block = F.shiftrightunsigned("key", 56)
    rows = keys.repartition(block).mapInArrow(run, "block int, bits binary").collect()
    table = np.zeros((BLOCKS, 1 << bits >> 3), np.uint8)
    for row in rows:
        table[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return table, bits


def holds(table: np.ndarray, bits: int, keys: np.ndarray) -> np.ndarray:
    """Whether both bits of each key are set."""
    block, *places = key_bits(keys, bits)
    one, other = (table[block, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 for place in places)
    return (one & other).astype(bool)


# What is dealt to a shard: arrays of keys, their uses, and for each a text that has it.
PARCEL = {"keys": np.uint64, "uses": np.uint32, "places": np.int32}


def mined(texts: DataFrame, lengths: range, support: int, shards: int, keep: Keep) -> DataFrame:
    """key, f and place of every phrase of these lengths that occurs f >= support times in a language; place is the hash of
    a text that has it. keep chooses what is looked at."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in gathered(batches, TEXT_WORDS):
            found = [(keys, counts, words.place[at]) for length, at, counts, keys in words.phrases(lengths[-1], keep) if length in lengths]
            if not found:
                continue
            columns = [np.concatenate(part) for part in zip(*found)]
            order = np.argsort(columns[0])
            columns = [column[order].astype(kind) for column, kind in zip(columns, PARCEL.values())]
            shard = ((columns[0] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            yield pa.record_batch({"shard": shard[cuts[:-1]]} | {
                name: pa.array([column[start:end].tobytes() for start, end in zip(cuts, cuts[1:])], pa.binary()) for name, column in zip(PARCEL, columns)})

    def mine(shard: pa.Table) -> pa.Table:
        keys, uses, places = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in shard[name]]) for name, kind in PARCEL.items())
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.add.reduceat(uses[order], firsts, dtype=np.int64)
        frequent = total >= support
        return pa.table({"key": keys[firsts[frequent]].view(np.int64), "f": total[frequent], "place": np.minimum.reduceat(places[order], firsts)[frequent]})

    return texts.mapInArrow(deal, "shard int, keys binary, uses binary, places binary").groupBy("shard").applyInArrow(mine, "key long, f long, place int")


def frequent_phrases(documents: DataFrame, longest: int = 5, support: int = 100) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size and f of all words and phrases that occur `support` times in a language, and lang and n,
    the words of each language."""
    spark = documents.sparkSession
    share_package(spark)
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(rf"[^{BREAKS}\t ]+"))).cast("long").alias("n"))
    totals = materialize(totals, "words-by-language")
    shards = max(SHARDS, (totals.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS)
    texts = texts.withColumn("place", F.hash("text", "lang"))

    common = materialize(mined(texts, range(1, 3), support, shards, lambda _, counts, *__: counts > 0), "frequent-pairs")
    pairs = spark.sparkContext.broadcast(bit_table(common))
    among_pairs = lambda length, counts, keys, _: counts > 0 if length > 2 else holds(*pairs.value, keys)
    found = common.unionByName(materialize(mined(texts, range(3, longest + 1), support, shards, among_pairs), "frequent-phrases"))
    shared = spark.sparkContext.broadcast(bit_table(found))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in gathered(batches, TEXT_WORDS):
            names = pa.array(words.langs, pa.string())
            for length, at, _, keys in words.phrases(longest, lambda _, __, keys, ___: holds(*shared.value, keys)):
                yield pa.record_batch({"key": keys.view(np.int64), "lang": names.take(pa.array(words.lang[at])),
                                       "phrase": words.spelled(at, length), "size": np.full(len(at), length, np.int32)})

    places = materialize(found.select("place").distinct(), "places")
    spelled = (texts.join(places, "place", "left_semi").distinct().mapInArrow(spell, "key long, lang string, phrase string, size int")
               .dropDuplicates(["key"]))
    return materialize(spelled.join(found.drop("place"), "key").drop("key"), "phrases"), totals


def collocations(documents: DataFrame, longest: int = 5, support: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r the two parts of its weakest cut, n all words; the score is 1000 a n / (l r), rounded
    down. A phrase is left out if one that holds it occurs at least `covered` percent as often.

    Columns read: text, lang; others are ignored. Text is compared with A-Z in lower case and split into pieces at
    .,;:!? and line ends, and these into words at spaces and tabs; phrases lie within pieces. A null text is empty, a
    null lang counts as `und`. Repeated rows count as often as they occur. An empty table has no phrases. Ties go to
    the more frequent phrase, then to the first in byte order.
    """
    found, totals = frequent_phrases(documents, longest, support)
    phrases = found.where("size > 1")
    part = found.select("lang", F.col("phrase").alias("part"), F.col("f").alias("of_part"))
    cuts = phrases.select("lang", "phrase", "size", "f", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    sides = [("l", F.expr("substring_index(phrase, ' ', k)")), ("r", F.expr("substring_index(phrase, ' ', k - size)"))]
    for name, text in sides:
        cuts = cuts.withColumn("part", text).join(part, ["lang", "part"]).drop("part").withColumnRenamed("of_part", name)
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.join(totals, "lang").withColumn("over", (F.lit(1000) * F.col("f")).cast("decimal(19,0)") * whole("n")).withColumn("under", whole("l") * whole("r"))
    weakest = cuts.groupBy("lang", "phrase", "f", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
    # A longer phrase that covers one also does so through every phrase between them, so one more word suffices.
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = (phrases.where("size > 2").select("lang", F.explode(ends).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("f"), F.lit(True)))
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY cut.score DESC, f DESC, phrase)")
    return (kept.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"))
