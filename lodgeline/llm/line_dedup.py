"""Removing lines that repeat an earlier line, up to a few edits.

Two lines within t edits, the shorter cut into t + 1 segments, have a segment in common: it occurs in the
longer line at nearly the same place. Every line is indexed under its segments with its length, and probes
with those of its substrings that can match at all. Lines that meet are verified by a banded bit-parallel edit
distance. Equal lines meet by their hash.

Longer lines may also differ in whole words, the more the longer they are. So few changes leave a run of words
intact, and of every run of that length each line is indexed under the same short passage: the one with the
smallest hash. Keys that the same lines have count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.repeats import runs
from lodgeline.llm.words import BASE, BASE_INVERSE, carried_columns, carried_schema, mixed, positions, slices, window_hashes, with_row_key
from lodgeline.sources.sinks import materialize

WORDS_AN_EDIT = 20  # one word may differ in about so many
PASSAGE = 5  # words
PIECE = 1 << 18  # bytes of lines that are hashed at once, so that they stay in the processor's cache
BUCKET_LINES = 40_000  # lines whose keys would fill one bucket, some million
RUNS = ((20, 69, 10), (70, 1 << 40, 14))  # where the shorter line has from the first to the second number of words, so long a run stays intact

Hashed = Callable[[np.ndarray, np.ndarray], np.ndarray]


def word_edits(words: int) -> int:
    """How many words may be inserted, deleted or replaced between two lines, the shorter of so many words."""
    return (words + WORDS_AN_EDIT // 2) // WORDS_AN_EDIT


def common_start(a: str | list[int], b: str | list[int], i: int = 0, j: int = 0) -> int:
    """The number of letters that a from i on and b from j on begin with, by steps that double and then halve."""
    most, low, step = min(len(a) - i, len(b) - j), 0, 16
    if not most or a[i] != b[j]:
        return 0
    while low + step <= most and a[i + low:i + low + step] == b[j + low:j + low + step]:
        low, step = low + step, 2 * step
    high = min(low + step, most)
    while low < high:
        middle = (low + high + 1) // 2
        if a[i + low:i + middle] == b[j + low:j + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def reaches(a: str | list[int], b: str | list[int], edits: int) -> bool:
    """Whether at most `edits` edits turn a into b, by how far each diagonal of the edit table is reached with every
    further edit. Their lengths differ by no more than that. The time follows the square of the edits, hardly the length."""
    far, goal = {0: common_start(a, b)}, len(a) - len(b)
    for left in range(edits - 1, -1, -1):
        last, far = far, {}
        for shift in range(max(min(last) - 1, goal - left), min(max(last) + 1, goal + left) + 1):  # others can't come back in time
            i = max(last.get(shift, -2) + 1, last.get(shift - 1, -2) + 1, last.get(shift + 1, -1))
            i = min(i, len(a), len(b) + shift)
            far[shift] = i + common_start(a, b, i, i - shift)
        if far.get(goal) == len(a):
            return True
    return far.get(goal) == len(a)


def within(a: str | list[int], b: str | list[int], edits: int) -> bool:
    """Whether at most `edits` insertions, deletions and replacements turn one text, or list of words, into the other.

    Differences between neighbouring cells of the edit table are kept as bits, for the band of diagonals that
    so few edits can reach. The band slides one row down with every letter of b; the distance is followed along
    its lowest diagonal and then along the last row.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = common_start(a, b)
    a, b = a[same:][::-1], b[same:][::-1]
    same = common_start(a, b)
    a, b = a[same:], b[same:]
    if not edits or not a or not b:
        return len(a) + len(b) <= edits
    if (edits + 1) ** 2 < len(b):
        return reaches(a, b, edits)
    top, full = 2 * edits, (1 << 2 * edits + 1) - 1
    letters: dict[str, int] = {}
    for k, letter in enumerate(a):
        letters[letter] = letters.get(letter, 0) | 1 << k + edits
    up, down, distance = full & ~((1 << edits) - 1), 0, min(edits, len(a))
    for j, letter in enumerate(b):
        match = letters.get(letter, 0) >> j & full
        same = ((((match & up) + up) ^ up) | match | down) & full
        right, left = (down | ~(same | up)) & full, same & up
        last = len(a) - 1 - j + edits  # where the band holds the last row
        if last >= top:
            distance += ~same >> top & 1
        else:
            distance += (right >> last & 1) - (left >> last & 1)
        if distance > 2 * edits + len(b) - len(a) + edits:  # more than the last row can make up for
            return False
        up, down = (left | ~(same >> 1 | right)) & full, same >> 1 & right
    return distance <= edits


@lru_cache(maxsize=8)
def powers(base: np.uint64, bits: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, base)))


def rolling(values: np.ndarray) -> Hashed:
    """A function that hashes the values from each of some places to another, wherever they stand."""
    bits = len(values).bit_length()
    sums, back = np.zeros(len(values) + 1, np.uint64), powers(BASE_INVERSE, bits)
    np.cumsum(values * powers(BASE, bits)[:len(values)], out=sums[1:])
    return lambda first, end: mixed((sums[end] - sums[first]) * back[first])


def segments(hashed: Hashed, sizes: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which lines are indexed or look for lines of the same or a smaller length, each with its line's
    index and the start and end of the segment it stands for. `hashed` has the letters, or words, of all lines in a
    row; sizes says how many each has."""
    begin, found = np.cumsum(sizes) - sizes, []
    for shorter in range(edits + 1):
        length = sizes - shorter
        width, longer, start = length // (edits + 1), length % (edits + 1), np.zeros(len(sizes), np.int64)
        for k in range(edits + 1):
            part = width + (k > edits - longer)
            # Edits before the segment shift it by at most k, edits after it by the rest.
            for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1):
                line = np.flatnonzero((length >= 0) & (start + shift >= 0) & (start + shift + part <= sizes))
                at = start[line] + shift
                end = at + part[line]
                key = hashed(begin[line] + at, begin[line] + end)
                found.append((mixed(key + (length[line] * (edits + 1) + k).astype(np.uint64) * BASE), line, at, end))
            start = start + part
    return tuple(np.concatenate(x) for x in zip(*found))


def letters(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all lines in a row, and how many each line has."""
    return np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32), np.fromiter(map(len, lines), np.int64, len(lines))


def hashed_letters(points: np.ndarray) -> Hashed:
    return rolling(mixed(points.astype(np.uint64) + np.uint64(1)))


def hashed_words(points: np.ndarray, sizes: np.ndarray, hashed: Hashed) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the lines in a row, and how many each line has. Words are runs of anything but ASCII white space."""
    full, opens = (points != 32) & ((points < 9) | (points > 13)), np.zeros(len(points) + 1, bool)
    ends = np.cumsum(sizes)
    opens[ends - sizes] = opens[-1] = True  # where a line begins, or the last one has ended
    first = np.flatnonzero(full & (opens[:-1] | ~np.append(False, full[:-1])[:len(full)]))
    last = np.flatnonzero(full & (opens[1:] | ~np.append(full[1:], False)[:len(full)]))
    return hashed(first, last + 1), np.bincount(np.searchsorted(ends, first, side="right"), minlength=len(sizes))


def word_keys(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that lines share if they differ in no more words than word_edits allows, each with its line's index."""
    line, place = positions(counts)
    short = (word_edits(counts) > 0) & (counts <= RUNS[0][0])
    keys, owner, _, _ = segments(rolling(hashes[short[line]]), counts[short], 1)
    owner = np.flatnonzero(short)[owner]
    passages = window_hashes(hashes, PASSAGE)
    for fewest, most, run in RUNS:
        size = max(len(hashes) - run + 1, 0)
        least = passages[:size]
        for k in range(1, run - PASSAGE + 1):
            least = np.minimum(least, passages[k:size + k])
        fits = (counts >= fewest) & (counts - word_edits(counts) <= most)
        at = np.flatnonzero(fits[line[:size]] & (place[:size] + run <= counts[line[:size]]))
        at = at[(np.diff(least[at], prepend=np.uint64(0)) != 0) | (np.diff(line[at], prepend=-1) != 0)]  # neighbours mostly agree
        keys, owner = np.concatenate([keys, least[at]]), np.concatenate([owner, line[at]])
    return keys, owner


def finer_keys(lines: list[str], keys: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that split the lines under each of `keys`, with the index of their line. Without the segment they share,
    two close lines are as close as before, so what is left of them shares a segment in turn. Lines that share words
    are split by the number of words that the shorter of two can have."""
    points, sizes = letters(lines)
    hashed = hashed_letters(points)
    found, line, start, end = segments(hashed, sizes, edits)
    hits = np.flatnonzero(found == keys[line])
    rests = list({(k, lines[k][:a] + lines[k][b:]) for k, a, b in zip(line[hits].tolist(), start[hits].tolist(), end[hits].tolist())})
    left, left_sizes = letters([x for _, x in rests])
    split, rest, _, _ = segments(hashed_letters(left), left_sizes, edits)
    owner = np.array([k for k, _ in rests], np.int64)[rest]
    worded = np.setdiff1d(np.arange(len(lines)), line[hits])
    words = hashed_words(points, sizes, hashed)[1][worded]
    of, fewer = positions(word_edits(words) + 1)
    owner = np.concatenate([owner, worded[of]])
    split = mixed(np.concatenate([split, (words[of] - fewer).astype(np.uint64)]) ^ mixed(keys[owner]))
    order = np.lexsort((split, owner))
    owner, split = owner[order], split[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (split[1:] != split[:-1]))[:len(owner)]
    return split[new], owner[new]


def _lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Text, number and dictionary index of every line that has a word; and the dictionary of lines."""
    split = pc.split_pattern(batch["text"], "\n")
    coded = split.flatten().dictionary_encode()
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
    owner, number = positions(split.value_lengths().to_numpy())
    at = np.flatnonzero(full[coded.indices.to_numpy()])
    return owner[at], number[at], coded.indices.to_numpy()[at], coded.dictionary


def _hashes(lines: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, lines.cast(pa.binary()).to_pylist()), np.uint64, len(lines)).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        owner, number, code, lines = _lines(batch)
        yield pa.record_batch({"line": _hashes(lines)[code], "doc": batch["doc"].to_numpy()[owner],
                               "place": batch["twin"].to_numpy().astype(np.int64)[owner] << 32 | number})


def _keys(edits: int, least: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of the lines, dealt to buckets; those of one bucket travel together."""
        for batch in slices(batches):
            _, _, code, lines = _lines(batch)
            lines = lines.take(pa.array(np.unique(code)))
            lines = lines.filter(pc.greater_equal(pc.utf8_length(lines), least))
            found = []
            for part in slices([pa.record_batch({"text": lines})], limit=PIECE):
                hashes = _hashes(part["text"])
                points, sizes = letters(part["text"].to_pylist())
                hashed = hashed_letters(points)
                for keys, owner, *_ in (segments(hashed, sizes, edits), word_keys(*hashed_words(points, sizes, hashed))):
                    found.append((keys, hashes[owner]))
            if not found:
                continue
            keys, line = (np.concatenate(x) for x in zip(*found))
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))  # short numbers sort fast
            order = np.argsort(bucket, kind="stable")
            keys, line, cuts = keys[order], line[order], np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
            full = np.flatnonzero(np.diff(cuts))
            parcels = lambda values: pa.array([values[cuts[k]:cuts[k + 1]].tobytes() for k in full], pa.binary())
            yield pa.record_batch({"bucket": full.astype(np.int32), "keys": parcels(keys), "lines": parcels(line)})

    return run


def _shared(crowd: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of keys that more than one line has; `crowded` where over `crowd` lines have the key. Other keys
        become a hash of their lines, so that lines which share several keys meet once."""
        parcels = [(np.frombuffer(k, np.uint64), np.frombuffer(x, np.int64)) for batch in batches
                   for k, x in zip(batch["keys"].to_pylist(), batch["lines"].to_pylist())]
        if not parcels:
            return
        key, line = (np.concatenate(x) for x in zip(*parcels))
        parcels.clear()
        order = np.argsort(key)
        same = np.diff(key[order]) == 0
        order = order[np.append(same, False) | np.append(False, same)]  # most keys have one line
        key, line = key[order], line[order]
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[:len(key)]
        key, line = key[new], line[new]
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        if not len(cuts):
            return
        sizes = np.diff(cuts, append=len(key))
        together = np.add.reduceat(mixed(line.view(np.uint64)), cuts)
        crowded = np.repeat(sizes > crowd, sizes)
        key, at = np.where(crowded, key, np.repeat(together, sizes)), np.flatnonzero(np.repeat(sizes > 1, sizes))
        yield pa.record_batch({"key": key[at].view(np.int64), "line": line[at], "crowded": crowded[at]})

    return run


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that were asked for, with where they stand."""
    for batch in slices(batches):
        out = []
        for text, doc, twin, asked in zip(batch["text"].to_pylist(), batch["doc"].to_pylist(), batch["twin"].to_pylist(), batch["asked"].to_pylist()):
            lines = text.split("\n")
            out += [(x["line"], lines[x["place"] & 0xFFFFFFFF], doc, x["place"]) for x in asked if x["place"] >> 32 == twin]
        yield pa.RecordBatch.from_pylist([dict(zip(("line", "content", "doc", "place"), x)) for x in out], schema=pa.schema(
            [("line", pa.int64()), ("content", pa.string()), ("doc", pa.int64()), ("place", pa.int64())]))


def _split_crowds(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same rows, those of crowded keys under finer keys."""
        for batch in batches:
            rows, keys, crowded = batch, batch["key"].to_numpy(), np.flatnonzero(batch["crowded"].to_numpy(zero_copy_only=False))
            if len(crowded):
                finer, owner = finer_keys(batch["content"].take(pa.array(crowded)).to_pylist(), keys[crowded].view(np.uint64), edits)
                calm = np.setdiff1d(np.arange(len(keys)), crowded)
                rows = batch.take(pa.array(np.concatenate([calm, crowded[owner]])))
                keys = np.concatenate([keys[calm], finer.view(np.int64)])
            yield pa.record_batch({"key": keys} | {c: rows[c] for c in ("line", "content", "doc", "place")})

    return run


def tallies(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each line has values with the same last five bits. One edit changes these counts by at most two in all."""
    counts = np.bincount(np.repeat(32 * np.arange(len(sizes)), sizes) + (values & 31).astype(np.int64), minlength=32 * len(sizes))
    return np.minimum(counts, 1 << 14).astype(np.int16).reshape(-1, 32)


def _near(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines within a few edits, or a few words, of an earlier line with the same key."""
        for rows, cuts in runs(batches):
            content, described = rows["content"].to_pylist(), []
            for part in slices(rows.select(["content"]).to_batches(), "content", PIECE):
                points, sizes = letters(part["content"].to_pylist())
                words, counts = hashed_words(points, sizes, hashed_letters(points))
                described.append((words, counts, tallies(points, sizes), tallies(words, counts)))
            words, counts, lettered, worded = (np.concatenate(x) for x in zip(*described))
            starts, allowed = np.cumsum(counts) - counts, word_edits(counts)
            worded_line = lambda k: words[starts[k]:starts[k] + counts[k]].tolist()
            _, place = positions(np.diff(cuts))
            found, live, back = np.zeros(len(content), bool), np.arange(len(content)), 0
            # Every line is compared with the one before it in its group, then with the one before that, and so on.
            while len(live := live[~found[live] & (place[live] > back)]):
                back += 1
                far = lambda table: np.abs(table[live] - table[live - back]).sum(axis=1)
                for k in live[far(lettered) <= 2 * edits].tolist():
                    found[k] = within(content[k], content[k - back], edits)
                few = np.minimum(allowed[live], allowed[live - back])
                for k, most in zip(*(x[(few > 0) & ~found[live] & (far(worded) <= 2 * few)].tolist() for x in (live, few))):
                    found[k] = within(worded_line(k), worded_line(k - back), most)
            yield pa.record_batch({"line": rows["line"].to_numpy()[found]})

    return run


def _cut(carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, totals, gone = [], [], []
            for text, twin, places in zip(batch["text"].to_pylist(), batch["twin"].to_pylist(), batch["places"].to_pylist()):
                drop = {x & 0xFFFFFFFF for x in places or () if x >> 32 == twin}
                totals.append(text.count("\n") + 1)
                gone.append(len(drop))
                texts.append("\n".join([x for k, x in enumerate(text.split("\n")) if k not in drop]) if drop else text)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()), "n_lines": np.array(totals, np.int64),
                                   "n_removed": np.array(gone, np.int64)} | carried_columns(batch, carried))

    return run


def remove_repeated_lines(documents: DataFrame, edits: int = 2, least_chars: int = 20, carried: list[str] = (), crowd: int = 4096) -> DataFrame:
    """doc_id, text, n_lines and n_removed of every row of documents.

    A line goes if an earlier one is equal, or if both have at least `least_chars` characters and are within
    `edits` edits or differ in no more words than word_edits allows: one in 10 to 29 words, two in 30 to 49, and
    so on. Earlier means a smaller doc_id (texts without one have places by hash), then a smaller line
    number; all lines are judged on the input. Blank lines stay. Null texts are one blank line. Columns named
    in `carried` follow; others are ignored. Rows equal in doc_id and text are treated alike.

    Lines that share a segment or passage are compared in one task; where over `crowd` rows do, they are first
    split by a second segment or by length, which loses no close pair.
    """
    rows = with_row_key(documents, carried)
    placed = rows.repartition("doc")
    lines = materialize(rows.select("text", "doc", "twin").mapInArrow(_occurrences, "line long, doc long, place long"), "lines")
    first = lines.groupBy("line").agg(F.min(F.struct("doc", "place")).alias("first")).select("line", "first.*")

    buckets = 8 + lines.count() // BUCKET_LINES
    keys = rows.select("text").mapInArrow(_keys(edits, least_chars, buckets), "bucket int, keys binary, lines binary")
    shared = keys.repartitionById(buckets, "bucket").mapInArrow(_shared(crowd), "key long, line long, crowded boolean").distinct()
    shared = materialize(shared, "line-keys")
    asked = shared.select("line").distinct().join(first, "line").groupBy("doc").agg(F.collect_list(F.struct("line", "place")).alias("asked"))
    texts = placed.join(asked, "doc").mapInArrow(_texts, "line long, content string, doc long, place long")
    met = shared.join(texts.dropDuplicates(["line"]), "line").select("key", "line", "crowded", "content", "doc", "place")
    near = (met.mapInArrow(_split_crowds(edits), "key long, line long, content string, doc long, place long").repartition("key").sortWithinPartitions("key", "doc", "place")
            .mapInArrow(_near(edits), "line long").distinct().withColumn("near", F.lit(True)))

    later = (F.col("doc") != F.col("d")) | (F.col("place") != F.col("p"))
    gone = lines.join(first.select("line", F.col("doc").alias("d"), F.col("place").alias("p")), "line").join(near, "line", "left").where(
        later | F.col("near")).groupBy("doc").agg(F.collect_list("place").alias("places"))
    return placed.join(gone, "doc", "left").mapInArrow(_cut(list(carried)), "doc_id long, text string, n_lines long, n_removed long" + carried_schema(documents, carried))
