"""Word times from the recogniser and subtitle clocks, against plain loops."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from tierframe.operators import word_matching
from tierframe.operators.word_matching import pair_words, vote_for_shift, word_runs


def norm(text: str | None) -> str:
    return re.sub(r"[!-/:-@\[-`{-~¿¡]", "", (text or "").replace("İ", "i").lower()).strip()


def us(seconds: float) -> int:
    return int(seconds * 1_000_000 + 0.5)


def plain_pairs(true, heard):
    """The most pairs, then the list of pairs that sorts first, by trying all."""

    @cache
    def best(i, j):
        if i == len(true):
            return 0, ()
        found = [best(i + 1, j)]
        for k in range(j, len(heard)):
            if heard[k] == true[i]:
                less, pairs = best(i + 1, k + 1)
                found.append((less - 1, ((i, k), *pairs)))
        return min(found)

    return best(0, 0)[1]


def test_pairs_sort_first():
    dice = random.Random(4)
    for _ in range(1500):
        true, heard = ("".join(dice.choices("abcd", k=dice.randrange(9))) for _ in range(2))
        assert tuple((i, j) for i, j in enumerate(pair_words(true, heard)) if j >= 0) == plain_pairs(true, heard), (true, heard)


def plain_vote(by_voter):
    """Count the voters of every window; ``by_voter``: voter to its shifts."""
    every = sorted(s for shifts in by_voter.values() for s in shifts)
    count, start = max((sum(any(d <= s <= d + 500_000 for s in shifts) for shifts in by_voter.values()), -d) for d in every)
    inside = [s for s in every if -start <= s <= -start + 500_000]
    return count, inside[(len(inside) - 1) // 2]


def test_votes(spark, monkeypatch):
    monkeypatch.setattr(word_matching, "_SHIFT_BLOCK_US", 700_000)
    dice, rows, groups = random.Random(8), [], defaultdict(lambda: defaultdict(list))
    for group in range(80):
        for voter in range(dice.randrange(1, 7)):
            for _ in range(dice.randrange(1, 6)):
                shift = dice.randrange(-12, 12) * 125_000
                rows.append((group, voter, shift))
                groups[group][voter].append(shift)
    got = vote_for_shift(spark.createDataFrame(rows, "file long, cue long, shift_us long"), "file", "cue").collect()
    assert {r.file: (r.n_agreeing, r.offset_us) for r in got} == {g: plain_vote(v) for g, v in groups.items()}


def test_runs_cross_blocks(spark):
    words = spark.createDataFrame([("r", i, str(i)) for i in range(1, 9001)] + [("s", 1, "a"), ("s", 2, "b")], "k string, place long, norm string")
    got = {r.place: r.run for r in word_runs(words, "k", "place", 4).collect()}
    assert got == {i: [str(i + k) for k in range(4)] for i in range(1, 8998)}
