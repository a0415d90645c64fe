"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may open with one system turn and then alternates between user
and assistant, ending with the assistant; it may also be empty.  The cheapest edits that
get there are found with one integer per edit.  Its high digits hold the cost.  Its low
digits hold the letters of the audit, at a fixed place for each turn and with zeros where
there is no letter.  The smallest sum of such integers over all ways through the
conversation is then the cheapest repair, and of equally cheap ones that whose audit
comes first; nothing else has to be compared.

A turn's letters always end with what happens to the turn itself, so two audits that are
compared place by place come out as they do letter by letter.  That also lets a long
conversation be solved in blocks from its end: of all that follows a block, only the
cost and the order of the (at most four) audits matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import map_batches
from tierframe.llm.ordered_runs import in_order, joined_digests
from tierframe.operators.ordering import SEQ_BLOCK, block_of, rank_in_order

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: Faults of a turn; the first that applies counts.
SOUND, BLANK, REPEATED, TRUNCATED = range(4)
NOT_SPACE = "[^\\x20\\x09-\\x0D]"

#: What has been said so far, and what may follow: nothing, system, user, assistant.
AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)

#: A plan holds one sign per edit: keep, delete, relabel as user or assistant, and
#: insert a user's or an assistant's turn.  Audits don't tell the roles apart.
KEEP, DROP = "K", "D"
RELABELLED, INSERTED = {"u": "U", "a": "A"}, {"u": "+", "a": "-"}
AUDIT = str.maketrans("UA+-", "RRII")
ROLES = {"U": "user", "A": "assistant", "+": "user", "-": "assistant"}

BLOCK = 64
#: Up to two letters of five values for each turn.
PLACE_BITS = 5
#: Digits for the order of the audits behind a block, which has two letters to spare.
COST_SHIFT = PLACE_BITS * (BLOCK + 1)


class Edit(NamedTuple):
    state: int
    cost: int
    letters: int
    plan: str


def _letters(plan: str) -> int:
    """The audit letters of ``plan`` as two digits, zero where there is none."""
    digits = [" DIKR".index(letter) for letter in plan.translate(AUDIT).ljust(2)]
    return digits[0] * 5 + digits[1]


def _edits(state: int, initial: str, fault: int) -> list[Edit]:
    """All that can be done at a turn: an insertion before it or none, then an edit."""
    found = []
    for inserted, start in [("", state)] + [(INSERTED[r], n) for r, n in AFTER[state].items() if r in INSERTED]:
        before = INSERT * len(inserted)
        found.append((start, before + DELETE, inserted + DROP))
        if fault in (SOUND, TRUNCATED):
            before += CUT_OFF * (fault == TRUNCATED)
            if initial in AFTER[start]:
                found.append((AFTER[start][initial], before, inserted + KEEP))
            found += [(n, before + RELABEL, inserted + RELABELLED[r]) for r, n in AFTER[start].items() if r in RELABELLED]
    return [Edit(after, cost, _letters(plan), plan) for after, cost, plan in found]


def _endings() -> list[Edit]:
    """For each state the turns to insert after the last one."""
    plans = ["", INSERTED["u"] + INSERTED["a"], INSERTED["a"], ""]
    return [Edit(0, INSERT * len(plan), _letters(plan), plan) for plan in plans]


#: A turn's code: its fault and the initial of its role, as one letter from A to P.
INITIALS = "sua?"


def edit_table() -> dict[str, list[list[Edit]]]:
    """For each code and state the edits to choose from."""
    codes = [(fault, initial) for fault in range(4) for initial in INITIALS]
    return {chr(65 + i): [_edits(state, initial, fault) for state in range(4)] for i, (fault, initial) in enumerate(codes)}


EDITS, ENDINGS = edit_table(), _endings()
LEGAL = {"su", "ua", "au"}


@lru_cache(maxsize=1 << 14)
def plan_repair(codes: str) -> tuple[int, str]:
    """The cost and the plan of the cheapest repair of turns with these codes."""
    if not codes:
        return 0, ""
    best = [(end.cost << COST_SHIFT) + end.letters for end in ENDINGS]
    choices = bytearray(4 * len(codes))
    for stop in range(len(codes), 0, -BLOCK):
        for k, i in enumerate(range(stop - 1, max(stop - BLOCK, 0) - 1, -1), start=1):
            place, following = PLACE_BITS * k, best
            best = []
            for state, edits in enumerate(EDITS[codes[i]]):
                sums = [following[e.state] + (e.cost << COST_SHIFT) + (e.letters << place) for e in edits]
                least = min(sums)
                choices[4 * i + state] = sums.index(least)
                best.append(least)
        # Behind the next block only the order of these audits counts.
        audits = [total & ((1 << COST_SHIFT) - 1) for total in best]
        ranks = {audit: rank for rank, audit in enumerate(sorted(set(audits)))}
        best = [(total >> COST_SHIFT << COST_SHIFT) + ranks[audit] for total, audit in zip(best, audits)]
    state, plan = 0, []
    for i, code in enumerate(codes):
        edit = EDITS[code][state][choices[4 * i + state]]
        plan.append(edit.plan)
        state = edit.state
    return best[0] >> COST_SHIFT, "".join(plan) + ENDINGS[state].plan


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with a digest of what they say, by which equal ones are found."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("bigint").alias("turn"), role, text).select(
        "*", F.xxhash64("role", "text").alias("said_a"), F.xxhash64(F.lit(1), "text", "role").alias("said_b")
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation: ``conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, plan``.

    ``gaps`` are missing turn numbers and ``illegal`` neighbours that may not follow
    each other, both before any edit.  The rules for odd rows are those of
    ``repair_turns``.  Only one letter per turn comes together for a conversation.
    """
    last = F.regexp_extract("text", f"({NOT_SPACE})[\\x20\\x09-\\x0D]*\\z", 1)
    thin = _marked(turns).select(
        "conv_id",
        "turn",
        "said_a",
        "said_b",
        F.substring("role", 1, 1).alias("initial"),
        F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    block = F.coalesce(block_of(F.col("turn"), SEQ_BLOCK), F.lit(-(1 << 62)))
    placed = rank_in_order(thin, ["conv_id"], ["turn", "said_a", "said_b"], block, "place")
    same = ["conv_id", "said_a", "said_b"]
    first = placed.groupBy(*same).agg(F.min("place").alias("first"))
    fault = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), REPEATED).otherwise(F.col("fault"))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS)), F.col("initial")), F.lit(0))
    code = F.char(F.lit(65) + 4 * fault + F.when(initial == 0, len(INITIALS) - 1).otherwise(initial - 1))
    parts = placed.join(first, same).groupBy("conv_id", block_of(F.col("place"), SEQ_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda t: t.code), "").alias("codes")
    )
    codes = parts.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "codes"))), lambda t: t.codes), "").alias("codes")
    )
    numbers = thin.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0).cast("bigint")).alias("gaps")
    )
    kind = thin.schema["conv_id"].dataType.simpleString()
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {kind}, gaps bigint, {', '.join(f'{c} bigint' for c in counts)}, plan string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for codes in batch.column(2).to_pylist():
                faults = [(ord(letter) - 65) // 4 for letter in codes]
                initials = [INITIALS[(ord(letter) - 65) % 4] for letter in codes]
                illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
                rows.append((*(faults.count(f) for f in (BLANK, REPEATED, TRUNCATED)), illegal, *plan_repair(codes)))
            columns = list(zip(*rows)) or [[]] * 6
            made = [pa.array(column, pa.int64()) for column in columns[:5]] + [pa.array(columns[5], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=["conv_id", "gaps", *counts, "plan"])

    return map_batches(numbers.join(codes, "conv_id").select("conv_id", "gaps", "codes"), run, schema)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, turn, role, text, edit``, edit being ``keep``,
    ``relabel`` or ``insert``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and ``plans`` is what
    ``plan_repairs`` made of it.  Turns are read in the order of ``turn``, null first;
    those of equal number in an order that depends only on what they say.  A null role or
    text is an empty one.  Repeated rows are turns, of which all but the first go.  Rows
    without ``conv_id`` are left out; other columns don't matter.  Inserted turns have no
    text and no number.

    The turns of a conversation leave in order within one partition, through which
    they pass one at a time.
    """
    steps = plans.select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit(0).cast("bigint").alias("said_a"),
        F.lit(0).cast("bigint").alias("said_b"), F.lit("").alias("role"), F.col("plan").alias("text"),
    )
    rows = in_order(_marked(turns).withColumn("kind", F.lit(1)).unionByName(steps), ["conv_id"], ["kind", "turn", "said_a", "said_b"])
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "turn", "role", "text", "edit"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, plan, at = None, "", 0

        def insertions() -> Iterator[tuple]:
            nonlocal at
            while at < len(plan) and plan[at] in "+-":
                yield current, None, ROLES[plan[at]], "", "insert"
                at += 1

        def packed(done: list[tuple], key: pa.DataType) -> pa.RecordBatch:
            types = [key, pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = list(zip(*done)) or [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        key = None
        for batch in batches:
            done, key = [], batch.schema.field(0).type
            for conv_id, is_turn, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not is_turn:
                    done += insertions()
                    current, plan, at = conv_id, text, 0
                    continue
                done += insertions()
                edit = plan[at]
                at += 1
                if edit == KEEP:
                    done.append((conv_id, turn, role, text, "keep"))
                elif edit != DROP:
                    done.append((conv_id, turn, ROLES[edit], text, "relabel"))
            yield packed(done, key)
        if key is not None:
            yield packed(list(insertions()), key)

    return map_batches(
        rows.select("conv_id", "kind", "turn", "role", "text"), run, f"conv_id {kind}, turn bigint, role string, text string, edit string"
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every id in ``conversations`` its faults, the cost and audit of its repair,
    and a digest of the repaired turns (``role:text``, joined by line breaks).

    The audit has the initials of keep, relabel (R), delete and insert in order.  A
    conversation without turns has no faults and an empty audit.
    """
    plans = plan_repairs(turns)
    repaired = repair_turns(turns, plans).select("conv_id", F.concat_ws(":", "role", "text").alias("said"))
    digests = joined_digests(repaired, ["conv_id"], "said", "\n", "repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id").distinct()
        .join(plans, "conv_id", "left")
        .join(digests, "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts),
            F.translate(F.coalesce("plan", F.lit("")), "UA+-", "RRII").alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
