"""The trie of conversation beginnings and the repair of turn order."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from tierframe.llm import prefix_trie as trie
from tierframe.llm import turn_repair as repair

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_totals(paths: dict[int, tuple]) -> dict[tuple, tuple]:
    """Members, children, leaves, saved characters and ends of every beginning."""
    members = defaultdict(set)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(c)
    result = {}
    for top, among in members.items():
        below = [p for p in members if p[: len(top)] == top]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(among) if paths[c] == top)
        children = sum(len(p) == len(top) + 1 for p in below)
        above = min(members[top[:-1]]) if top else None
        result[min(among), len(top)] = (above, len(among), children, leaves, saved, sha(ends))
    return result


@pytest.mark.parametrize("band", [2, 3, 32])
def test_trie_of_any_depth(spark, monkeypatch, band):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "ID_BLOCK", 4)
    dice = random.Random(band)
    paths = {}
    for c in range(60):
        start = dice.choice([()] + list(paths.values()))
        paths[c] = start[: dice.randrange(len(start) + 1)] + tuple(dice.choices(["a", "bb", ""], k=dice.randrange(9)))
    assert max(map(len, paths.values())) > 3 * 3
    rows = [(c, i, "user", text, "x") for c, path in paths.items() for i, text in enumerate(path)]
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id int")
    got = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_totals(paths) and len(got) == len(plain_totals(paths))


def test_trie_of_odd_rows(spark):
    rows = [
        (1, None, None, None, "x"), (1, 0, "user", "é", "x"), (1, 0, "user", "é", "x"),
        (2, 5, "", "", "x"), (2, 9, "user", "é", "x"), (None, 1, "user", "lost", "x"),
    ]
    got = trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    # Both start with an empty turn and the same word; the first says the word again.
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 2, 1), (1, 3, 1, 0)]
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def plain_plan(codes: str) -> tuple[int, str]:
    """The least (cost, audit) over all edits, as pairs of number and text."""

    @cache
    def least(i: int, state: int, inserted: int):
        found = [(0, "")] if i == len(codes) and state in repair.COMPLETE else []
        if inserted < 3:
            found += [(repair.INSERT + c, "I" + a) for r, n in repair.AFTER[state].items() if r != "s" for c, a in least(i, n, inserted + 1)]
        if i < len(codes):
            fault, initial = divmod(ord(codes[i]) - 65, 4)
            found += [(repair.DELETE + c, "D" + a) for c, a in least(i + 1, state, 0)]
            if fault in (repair.SOUND, repair.TRUNCATED):
                more = repair.CUT_OFF * (fault == repair.TRUNCATED)
                for r, n in repair.AFTER[state].items():
                    for c, a in least(i + 1, n, 0):
                        if r == repair.INITIALS[initial]:
                            found.append((more + c, "K" + a))
                        if r != "s":
                            found.append((more + repair.RELABEL + c, "R" + a))
        return [min(found)] if found else []

    return least(0, 0, 0)[0]


@pytest.mark.parametrize(("insert", "cut_off", "block"), [(5, 5, 64), (5, 5, 1), (1, 0, 64), (1, 0, 2), (2, 1, 3)])
def test_cheapest_plans(monkeypatch, insert, cut_off, block):
    """Cheap insertions, which the usual costs never choose, are tried too."""
    monkeypatch.setattr(repair, "INSERT", insert)
    monkeypatch.setattr(repair, "CUT_OFF", cut_off)
    monkeypatch.setattr(repair, "EDITS", repair.edit_table())
    monkeypatch.setattr(repair, "ENDINGS", repair._endings())
    monkeypatch.setattr(repair, "BLOCK", block)
    monkeypatch.setattr(repair, "COST_SHIFT", repair.PLACE_BITS * (block + 1))
    dice, used = random.Random(insert), set()
    for _ in range(1500):
        codes = "".join(dice.choices("AAABBBBCCCCDEFIJKMNO", k=dice.randrange(12)))
        cost, plan = repair.plan_repair.__wrapped__(codes)
        assert (cost, plan.translate(repair.AUDIT)) == plain_plan(codes), codes
        used |= set(plan)
    assert ("+" in used) == (insert == 1)


def test_repair_of_odd_rows(spark):
    # Made-up turns: out of order, blank, repeated, without a role, a number or an id.
    rows = [
        (1, 3, "assistant", "Yes.", "x"), (1, None, "user", "Is it?", "x"), (1, 4, "assistant", " \t", "x"),
        (1, 5, "assistant", "Yes.", "x"), (1, 7, None, "Why?", "x"), (1, 8, "assistant", "Because.\n", "x"),
        (2, 1, "user", None, "x"), (None, 1, "user", "Hm.", "x"), (4, 1, "system", "Be kind.", "x"), (4, 2, "user", "Hello", "x"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    plans = repair.plan_repairs(turns)
    assert sorted(tuple(r) for r in plans.collect()) == [
        (1, 1, 1, 1, 0, 4, 5, "KKDDUK"), (2, 0, 1, 0, 0, 0, 2, "D"), (4, 0, 0, 0, 1, 0, 4, "DD"),
    ]
    assert [tuple(r) for r in repair.repair_turns(turns, plans).collect()] == [
        (1, None, "user", "Is it?", "keep"), (1, 3, "assistant", "Yes.", "keep"),
        (1, 7, "user", "Why?", "relabel"), (1, 8, "assistant", "Because.\n", "keep"),
    ]
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id bigint")
    report = {r.conv_id: r for r in repair.repair_report(turns, ids).collect()}
    assert report[1].repaired_sha256 == sha("user:Is it?\nassistant:Yes.\nuser:Why?\nassistant:Because.\n")
    assert (report[1].audit, report[2].audit) == ("KKDDRK", "D")
    assert tuple(report[3])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert repair.repair_report(turns.where("false"), ids.where("false")).collect() == []


def test_repair_with_insertions(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "Hi.", "x"), (1, 2, "user", "Bye.", "x"), (2, 1, "user", "a.", "x")], TURNS)
    plans = spark.createDataFrame([(1, "+KK-"), (2, "K-"), (3, "+-")], "conv_id bigint, plan string")
    got = sorted((r.conv_id, r.role, r.text, r.edit) for r in repair.repair_turns(turns, plans).collect())
    assert got == [
        (1, "assistant", "", "insert"), (1, "assistant", "Hi.", "keep"), (1, "user", "", "insert"), (1, "user", "Bye.", "keep"),
        (2, "assistant", "", "insert"), (2, "user", "a.", "keep"), (3, "assistant", "", "insert"), (3, "user", "", "insert"),
    ]
