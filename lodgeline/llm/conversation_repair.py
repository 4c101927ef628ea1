"""Repairing the structure of conversations: the cheapest edits that make the turns alternate again.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, or no turns at all.
In Chomsky normal form the grammar's symbols say from which state to which a span of turns leads (start, after the
system turn, after a user turn, after an assistant turn), and a span derives from a shorter one on its left and one on
its right. The cell of a span holds the cheapest edits for each symbol, ties by the letters of the edits, and is closed
over inserted turns. Cells are combined bottom-up, from single turns to spans twice as long each time. Every derivation
passes through one state in the middle of its span, so one split of a span finds the best of all.

Edits: K keeps a turn, R gives it the role user or assistant, D deletes it, I inserts an empty turn. Blank turns and
repeated ones can only be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.session import share_package
from lodgeline.sources.sinks import materialize

RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn whose role begins with this letter, from each state where one may follow.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
BLOCK = 4096
Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of a span from those of its two parts."""
    cell: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, after = right[middle, end]
                found = (cost + more, edits + after)
                if (start, end) not in cell or found < cell[start, end]:
                    cell[start, end] = found
    return cell


def inserted() -> Cell:
    """Any number of inserted turns, none included."""
    none = {(state, state): (0, "") for state in range(4)}
    one = {(a, b): (INSERT, "I") for role in "ua" for a, b in FOLLOWS[role].items()}
    cell = none
    for _ in range(3):
        longer = joined(cell, one)
        cell = {span: min(c[span] for c in (none, cell, longer) if span in c) for span in {**cell, **longer}}
    return cell


INSERTED = inserted()


@lru_cache(maxsize=None)
def turn_cell(sign: str) -> Cell:
    """One turn and what is inserted after it. The sign is the first letter of its role (x: any other role), a capital
    if the text is cut off, or '-' if the turn must go."""
    cell: Cell = {(state, state): (DELETE, "D") for state in range(4)}
    if sign != "-":
        extra = CUT_OFF if sign.isupper() else 0
        for letter in "ua":
            for step in FOLLOWS[letter].items():
                cell[step] = (RENAME + extra, "R")
        for step in FOLLOWS.get(sign.lower(), {}).items():
            cell[step] = (extra, "K")
    return joined(cell, INSERTED)


@lru_cache(maxsize=1 << 16)
def short_cell(signs: str) -> Cell:
    return turn_cell(signs) if len(signs) == 1 else joined(short_cell(signs[:len(signs) // 2]), short_cell(signs[len(signs) // 2:]))


def cheapest_edits(signs: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given by the signs of its turns."""
    cells = [short_cell(signs[k:k + 8]) for k in range(0, len(signs), 8)]
    while len(cells) > 1:
        cells = [joined(*pair) if len(pair) == 2 else pair[0] for pair in (cells[k:k + 2] for k in range(0, len(cells), 2))]
    whole = joined(INSERTED, cells[0]) if cells else INSERTED
    return min(whole[START, end] for end in (START, ASSISTANT) if (START, end) in whole)


def repaired_roles(signs: str, edits: str) -> list[str | None]:
    """The new role of every turn that the edits rename or insert; None for the others."""
    state, turn, roles = START, 0, []
    for edit in edits:
        role = None
        if edit == "K":
            state = FOLLOWS[signs[turn].lower()][state]
        elif edit != "D":
            state = ASSISTANT if state == USER else USER
            role = ROLES[state]
        turn += edit != "I"
        roles.append(role)
    return roles


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its fault (blank, duplicate, truncated or null) and `at`, a number that rises with conv_id and turn.

    Rows are put in order by ranges, so a long conversation is spread over several tasks.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    copy = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn)")
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = (rows.withColumn("copy", copy).withColumn("fault", fault)
               .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text", "copy"))
    return materialize(ordered.drop("copy").withColumn("at", F.monotonically_increasing_id()), "turns")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits, wrong, plans = [], [], [], []
        for blocks in batch["blocks"].to_pylist():
            signs, initials = "".join(b["signs"] for b in blocks), "".join(b["initials"] for b in blocks)
            cost, edits = cheapest_edits(signs)
            places = [at for b in blocks for at in range(b["first"], b["first"] + len(b["signs"]))]
            turn, plan = iter(places), []
            for place, (edit, role) in enumerate(zip(edits, repaired_roles(signs, edits))):
                at = None if edit == "I" else next(turn)
                if edit != "D":
                    plan.append({"place": place, "at": at, "new_role": role})
            costs.append(cost)
            audits.append(edits)
            wrong.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))))
            plans.append(plan)
        kind = pa.list_(pa.struct([("place", pa.int64()), ("at", pa.int64()), ("new_role", pa.string())]))
        yield pa.record_batch({"conv_id": batch["conv_id"], "illegal": pa.array(wrong, pa.int64()), "cost": pa.array(costs, pa.int64()),
                               "audit": pa.array(audits, pa.string()), "plan": pa.array(plans, kind)})


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings per conversation, and the repaired turns.

    Findings: conv_id, gaps (missing numbers between the first and the last turn), blank, duplicate and truncated turns,
    illegal (neighbours whose roles may not follow each other), cost, and audit, the letters of the edits in order.
    Repaired turns: conv_id, place (rising), role, text.

    Columns read: conv_id, turn, role, text; others are ignored. Turns are taken in order of turn, null first, then role
    and text. A null role or text counts as empty. Rows without conv_id form one conversation. An empty table gives
    empty results. Of a conversation's turns, only two letters each come together in one row.
    """
    share_package(conversations.sparkSession)
    turns = marked_turns(conversations)
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    letters = F.sort_array(F.collect_list(F.struct("at", initial.alias("initial"), sign.alias("sign"))))
    spelled = lambda name: F.array_join(F.transform("letters", lambda x: x[name]), "").alias(name + "s")
    blocks = (turns.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.min("at").alias("first"), letters.alias("letters"))
              .select("conv_id", "first", spelled("initial"), spelled("sign")))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "initials", "signs"))).alias("blocks"))
    schema = "conv_id long, illegal long, cost long, audit string, plan array<struct<place:long,at:long,new_role:string>>"
    repaired = materialize(whole.select(F.col("conv_id").cast("long").alias("conv_id"), "blocks").mapInArrow(_repair, schema), "repairs")
    numbers = turns.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counted = numbers.groupBy(F.col("conv_id").cast("long").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    findings = (repaired.join(counted, repaired["conv_id"].eqNullSafe(counted["id"]))
                .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    plan = repaired.select("conv_id", F.inline("plan"))
    kept = plan.join(turns.select("at", "role", "text"), "at", "left")
    return findings, kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
