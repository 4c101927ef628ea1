"""Formatting conversations as training windows of limited length.

A running sum of the turns' tokens decides where a window ends, always between turns. Each window opens with the
conversation's system turn and as many of the latest turns as a limit allows; these are repeated for context, and only
new assistant texts count for the loss. A turn is written as

    <|im_start|>role
    text<|im_end|>

with a line feed after it. Where '<' and '|' would meet in a text, or have only backslashes between them, one backslash
more goes before the '|', and one less when read back, so texts can't forge marks. A turn of more than half a window is
cut; all but its last part lack the end mark, and each goes on at the start of the next window's new text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.llm.packing import fast_encoding
from lodgeline.llm.words import slices
from lodgeline.session import share_package
from lodgeline.sources.sinks import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
MARKS = 6  # tokens of the marks, the role and the line feeds of a turn
ROLE_CODES = {"%": "%25", "\n": "%0A", "|": "%7C"}  # what a role can't hold as it is
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)(?:<\|im_end\|>\n|\Z)", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def short_parts(text: str, encoding, limit: int) -> list[tuple[str, int]]:
    """The text in parts of at most `limit` tokens, with their tokens: whole, or else halved as often as needed."""
    if len(text) <= 8 * limit:
        tokens = len(encoding.encode_ordinary(text))
        if tokens <= limit or len(text) < 2:
            return [(text, tokens)]
    half = len(text) // 2
    return short_parts(text[:half], encoding, limit) + short_parts(text[half:], encoding, limit)


def turn_parts(conversations: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Every turn, escaped and cut where longer than `limit` tokens, with its tokens. Turns of one number are put in
    order by role, the opening of the text and their place in the input."""
    shared = conversations.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = fast_encoding(shared.value)
        for batch in slices(batches):
            rows = {name: [] for name in ("row", "text", "part", "last", "tokens")}
            for row, text in enumerate(batch["text"].to_pylist()):
                parts = short_parts(text, encoding, limit - MARKS)
                for part, (piece, tokens) in enumerate(parts):
                    # Escaping may add a token for each backslash.
                    shown = escape(piece)
                    for name, value in zip(rows, (row, shown, part, part == len(parts) - 1, tokens + len(shown) - len(piece) + MARKS)):
                        rows[name].append(value)
            of = pa.array(rows.pop("row"), pa.int64())
            kinds = {"text": pa.string(), "part": pa.int64(), "last": pa.bool_(), "tokens": pa.int64()}
            yield pa.record_batch({name: batch[name].take(of) for name in ("conv_id", "turn", "role", "opening", "copy")}
                                  | {name: pa.array(rows[name], kind) for name, kind in kinds.items()})

    role = F.coalesce("role", F.lit(""))
    for letter, code in ROLE_CODES.items():
        role = F.replace(role, F.lit(letter), F.lit(code))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), F.coalesce(F.substring("text", 1, 64), F.lit("")).alias("opening"),
                                F.monotonically_increasing_id().alias("copy"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "conv_id long, turn long, role string, opening string, copy long, text string, part long, last boolean, tokens long")


def window_plan(budget: int, history: int):
    """A function over the sorted parts' numbers that says which parts stand in which window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, window, used, system, recent, open_turn = (), 0, 0, None, deque(), False
        for batch in batches:
            rows = []
            for conv, at, part, last, tokens, is_system in zip(*(batch[n].to_pylist() for n in ("conv_id", "at", "part", "last", "tokens", "is_system"))):
                if (conv,) != current:
                    current, window, used, system, open_turn = (conv,), 0, 0, None, False
                    recent.clear()
                    if is_system and last and part == 0 and tokens <= budget // 4:
                        system = (at, tokens)
                elif used + tokens > budget or open_turn:
                    window, used = window + 1, 0
                    for old, size in ([system] if system else []) + list(recent):
                        rows.append((conv, window, used, old, True))
                        used += size
                rows.append((conv, window, used, at, False))
                used += tokens
                open_turn = not last
                if system is None or at != system[0]:
                    recent.append((at, tokens))
                    if part or not last:
                        recent.clear()  # a cut turn isn't repeated, nor what came before it
                while sum(size for _, size in recent) > history:
                    recent.popleft()
            kinds = {"conv_id": pa.int64(), "window": pa.int64(), "place": pa.int64(), "at": pa.int64(), "repeated": pa.bool_()}
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})
    return run


def format_windows(conversations: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """conv_id, window (from 0), text, tokens (an upper bound), new_from (where new turns begin), continued (whether
    the first of them goes on from the window before) and loss, the spans (start, end) of text to learn from.

    Offsets count code points. tokenizer is the text of a byte-level tokenizer file; `history` is at most a quarter of
    `budget`. A system turn of over a quarter of it isn't repeated.

    Columns read: conv_id, turn, role, text; others are ignored. Turns are taken in order of turn, null first, then role
    and text. A null role or text counts as empty; rows without conv_id form one conversation; repeated rows stay.
    An empty table gives no windows. Only the turns' numbers of tokens pass through one task per conversation.
    """
    if history > budget // 4:
        raise ValueError("history takes at most a quarter of the budget")
    share_package(conversations.sparkSession)
    parts = materialize(turn_parts(conversations, tokenizer, budget // 2).withColumn("at", F.monotonically_increasing_id()), "turn-parts")
    plan = (parts.select("conv_id", "turn", "role", "opening", "copy", "part", "at", "last", "tokens").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "opening", "copy", "part")
            .select("conv_id", "at", "part", "last", "tokens", (F.col("role") == "system").alias("is_system"))
            .mapInArrow(window_plan(budget, history), "conv_id long, window long, place long, at long, repeated boolean"))
    placed = plan.join(parts.select("at", "role", "text", "part", "last", "tokens"), "at")
    head = F.concat(F.lit(OPEN), "role", F.lit("\n"))
    turn = F.struct("place", F.concat(head, "text", F.when(F.col("last"), CLOSE).otherwise("")).alias("shown"), "repeated",
                    (~F.col("repeated") & (F.col("role") == "assistant")).alias("learned"), F.length(head).alias("head"), F.length("text").alias("size"),
                    (F.col("part") > 0).alias("continued"))
    grouped = placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("tokens"))
    spans = F.expr("""aggregate(turns, named_struct('at', 0, 'new_from', 0, 'loss', cast(array() AS array<struct<start:int,end:int>>)),
        (s, t) -> named_struct('at', s.at + length(t.shown), 'new_from', s.new_from + if(t.repeated, length(t.shown), 0),
            'loss', if(t.learned, concat(s.loss, array(named_struct('start', s.at + t.head, 'end', s.at + t.head + t.size))), s.loss)))""")
    return (grouped.withColumn("spans", spans)
            .select("conv_id", "window", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("text"), "tokens",
                    F.col("spans.new_from").alias("new_from"), F.exists("turns", lambda t: t["continued"]).alias("continued"), F.col("spans.loss").alias("loss")))


def new_turns(text: str, new_from: int) -> list[tuple[str, str]]:
    """Role and text of the turns that a window adds, read back from its text."""
    found = []
    for role, shown in TURN.findall(text[new_from:]):
        for letter, code in reversed(ROLE_CODES.items()):
            role = role.replace(code, letter)
        found.append((role, unescape(shown)))
    return found
