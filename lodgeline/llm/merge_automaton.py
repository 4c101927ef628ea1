"""Byte-pair encoding by a deterministic automaton compiled from the merge list.

The automaton over tokens starts with one state and an arc for every byte. Each merge (a, b) -> c adds
one gadget: the state reached by `a` is copied without its arc for `b` (after `a`, a plain `b` would have
been merged), every state with an arc for `a` gains one for `c`, and `c` ends where `b` ended. Paths
through the result spell exactly the token sequences that the merges produce, so every prefix of a word
has one path, and one last token. The gadgets' arcs aren't stored: the time at which each merge comes is, and
whether a state has an arc follows from these times when a text first needs it.

Reading bytes, the automaton follows the paths of all tokens still open. Those sets of open tokens are the
states of a byte-driven table, filled in when a transition is first needed. Encoding is one table look-up
per byte, for all words of a batch at once; decoding concatenates the byte strings that label the arcs.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NEVER = 1 << 60
SPREAD = 0x9E3779B1  # odd multiplier of the table's hash; products with keys below 2^31 stay in 63 bits
# The byte-level split of text into words, as the vocabulary files of this kind declare it.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class MergeAutomaton:
    """labels: the bytes of each token id; merges: (left id, right id, merged id) in order of priority."""

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int, int]], max_states: int = 200_000):
        self.labels, self.max_states = labels, max_states
        self.lengths = np.array([len(x) for x in labels])
        made = {merged for _, _, merged in merges}
        self.born = [0] * len(labels)
        self.left, self.right = [-1] * len(labels), [-1] * len(labels)
        self.lost: dict[tuple[int, int], int] = {}
        for time, (left, right, merged) in enumerate(merges, 1):
            self.lost.setdefault((left, right), time)
            self.born[merged], self.left[merged], self.right[merged] = time, left, right
        self.children: dict[int, int] = {}
        self.token_at, self.inner = [-1], set()
        for token, label in enumerate(labels):
            if len(label) == 1 or token in made:
                self._add_label(token, label)
        self._reset()

    def _add_label(self, token: int, label: bytes) -> None:
        node = 0
        for byte in label:
            self.inner.add(node)
            node = self.children.setdefault(node << 8 | byte, len(self.token_at))
            if node == len(self.token_at):
                self.token_at.append(-1)
        self.token_at[node] = token

    def _reset(self) -> None:
        start = [(0, -1)]
        self.open, self.numbers = [start], {(-1, *start): 0}
        self.last = np.full(1024, -1, np.int32)
        # The table is sparse: most states have one or two transitions. Entry k leads from keys[k] (a state and a
        # byte) to the state after[k]; a key is at its hash, or in the next free place.
        self.keys, self.after, self.filled = np.full(4096, -1, np.int64), np.zeros(4096, np.int32), 0

    def _without(self, state: int, token: int, until: int) -> bool:
        """Whether the state reached by token `state` had lost its arc for `token` by time `until`."""
        limit = NEVER
        while state >= 0:
            time = self.lost.get((state, token))
            if time is not None and time < limit and time <= until:
                return True
            limit, state = self.born[state], self.right[state]
        return False

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` may follow the token `state` (-1: the start of a word)."""
        until = NEVER
        while state >= 0 and token >= 0:
            if self._without(state, token, until):
                return False
            until, token = self.born[token], self.left[token]
        return True

    def _grow(self, state: int, byte: int) -> int:
        """The state that follows `state` on `byte`."""
        reached, last = [], -1
        for node, before in self.open[state]:
            node = self.children.get(node << 8 | byte)
            if node is not None:
                if node in self.inner:
                    reached.append((node, before))
                token = self.token_at[node]
                if token >= 0 and self.has_arc(before, token):
                    last = token
        reached.append((0, last))
        number = self.numbers.setdefault((last, *reached), len(self.open))
        if number == len(self.open):
            self.open.append(reached)
            if number == len(self.last):
                self.last = np.concatenate([self.last, np.full_like(self.last, -1)])
            self.last[number] = last
        return number

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in the table, or where it would go."""
        place = (keys * SPREAD >> 20) & len(self.keys) - 1
        off = np.flatnonzero((self.keys[place] != keys) & (self.keys[place] >= 0))
        while len(off):
            place[off] = place[off] + 1 & len(self.keys) - 1
            held = self.keys[place[off]]
            off = off[(held != keys[off]) & (held >= 0)]
        return place

    def _add(self, key: int, number: int) -> None:
        if 2 * self.filled >= len(self.keys):
            known = np.flatnonzero(self.keys >= 0)
            keys, after = self.keys[known], self.after[known]
            self.keys, self.after, self.filled = np.full(2 * len(self.keys), -1, np.int64), np.zeros(2 * len(self.keys), np.int32), 0
            for k, n in zip(keys.tolist(), after.tolist()):
                self._add(k, n)
        place = (key * SPREAD >> 20) & len(self.keys) - 1
        while self.keys[place] >= 0:
            place = place + 1 & len(self.keys) - 1
        self.keys[place], self.after[place], self.filled = key, number, self.filled + 1

    def _follow(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """One table look-up per word; transitions met for the first time are added."""
        keys = states.astype(np.int64) << 8 | read
        place = self._places(keys)
        new = keys[self.keys[place] < 0]
        if len(new):
            for key in np.unique(new).tolist():
                self._add(key, self._grow(key >> 8, key & 255))
            place = self._places(keys)
        return self.after[place]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-split words, one after another, and the number of ids of each word."""
        if len(self.open) > self.max_states:
            self._reset()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), np.uint8)
        order = np.argsort(-sizes, kind="stable")
        longest, states = -sizes[order], np.zeros(len(words), np.int32)
        path = np.empty(len(data), np.int32)
        for at in range(int(sizes.max(initial=0))):
            live = np.searchsorted(longest, -at)  # the words longer than `at`
            place = starts[order[:live]] + at
            states[:live] = self._follow(states[:live], data[place])
            path[place] = self.last[states[:live]]
        # From a word's end, each last token leads to the end of the one before it.
        word, left, steps = np.flatnonzero(sizes), sizes[sizes > 0], []
        while len(word):
            token = path[starts[word] + left - 1]
            steps.append((word, token))
            left = left - self.lengths[token]
            word, left = word[left > 0], left[left > 0]
        counts = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(words)) if steps else sizes
        ends, ids = np.cumsum(counts), np.empty(int(counts.sum()), "<u4")
        for back, (word, token) in enumerate(steps, 1):
            ids[ends[word] - back] = token
        return ids, counts


@lru_cache(maxsize=2)
def token_labels(tokenizer_json: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    added = {x["id"]: x["content"].encode() for x in spec["added_tokens"]}
    labels = {n: bytes(letters[c] for c in token) for token, n in spec["model"]["vocab"].items() if n not in added} | added
    return [labels.get(n, b"") for n in range(1 + max(labels))]


def decode(ids: bytes, labels: list[bytes]) -> str:
    """Concatenates the labels of the arcs; bytes that aren't UTF-8 become replacement characters."""
    return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts by the byte-level tokenizer file whose JSON text is given."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        labels = token_labels(tokenizer_json)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def encode(self, text: str) -> bytes:
        """Ids of one text: added tokens are cut out first, the rest is split into words."""
        out = []
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                out.append(np.array([self.added[part]], "<u4"))
            else:
                out.append(self.automaton.encode_words([w.encode() for w in WORD_PATTERN.findall(part)])[0])
        return b"".join(x.tobytes() for x in out)

    def encode_batch(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text.

        A word always begins at a space that a non-space character follows. Texts are cut there, and each
        distinct piece is encoded once. Texts where another kind of space follows a space, and those with
        added tokens, are split as a whole.
        """
        if not len(texts):
            return []
        pieces = pc.split_pattern(texts, " ")
        ends = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        first = pieces.flatten().take(pa.array(ends[:-1])).dictionary_encode()
        inside, opening = coded.dictionary.to_pylist(), first.dictionary.to_pylist()
        codes = coded.indices.to_numpy().copy()
        codes[ends[:-1]] = first.indices.to_numpy() + len(inside)
        unsure = np.array([not p or p[0].isspace() for p in inside] + [False] * len(opening))
        # Each sure piece starts at a word boundary, so one split of them in a row splits each. The others could
        # take white space from the piece before them; texts that have one are split as a whole below.
        sure = ["" if u else " " + p for p, u in zip(inside, unsure)]
        words = WORD_PATTERN.findall("".join(sure))
        reach = np.cumsum([len(p) for p in sure])
        owner = np.searchsorted(reach, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))
        split = [WORD_PATTERN.findall(p) for p in opening]
        owner = np.concatenate([owner, np.repeat(np.arange(len(inside), len(unsure)), [len(x) for x in split])])
        ids, counts = self.automaton.encode_words([w.encode() for x in (words, *split) for w in x])
        sizes = np.bincount(owner, weights=counts, minlength=len(unsure)).astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        per_piece = sizes[codes]
        stops = np.concatenate([[0], np.cumsum(per_piece)])
        flat = ids[np.repeat(begins[codes] - stops[:-1], per_piece) + np.arange(stops[-1])].tobytes()
        bounds = (4 * stops[ends]).tolist()
        whole = np.logical_or.reduceat(unsure[codes], ends[:-1])
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return [self.encode(texts[k].as_py()) if whole[k] else flat[bounds[k]:bounds[k + 1]] for k in range(len(texts))]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary."""
    return TextEncoder(tokenizer_json)
