"""Matching the words of two texts that say nearly the same thing.

``time_words`` gives the words of a corrected text the times of a recogniser's words,
and ``vote_for_shift`` finds how far two clocks are apart from the places where runs of
words agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierframe.operators.ordering import block_of, rank_in_order
from tierframe.session import ship_package

#: Shifts that differ by up to so much may come from one and the same clock.
TOLERANCE_US = 500_000
_SHIFT_BLOCK_US = 600_000_000


def pair_words(true: Sequence[str], heard: Sequence[str]) -> list[int]:
    """For each word of ``true`` the position of its partner in ``heard``, or -1.

    Partners are equal and keep their order.  As many words as possible get one; of
    all ways to do that, the earliest words are paired, each as early as can be.
    """
    start = 0
    while start < min(len(true), len(heard)) and true[start] == heard[start]:
        start += 1
    codes = {word: code for code, word in enumerate(dict.fromkeys([*true, *heard]))}
    a = [codes[word] for word in true[start:]]
    b = np.array([codes[word] for word in heard[start:]], np.int64)
    # Row i, column j: the most pairs between the words from i and from j on.
    most = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        paired = np.where(b == a[i], most[i + 1, 1:] + 1, 0)
        most[i, :-1] = np.maximum.accumulate(np.maximum(most[i + 1, :-1], paired)[::-1])[::-1]
    partners, j = list(range(start)), 0
    for i, code in enumerate(a):
        left = most[i, j]
        fits = np.flatnonzero((b[j:] == code) & (most[i + 1, j + 1 :] == left - 1)) if left else []
        partners.append(start + j + int(fits[0]) if len(fits) else -1)
        if len(fits):
            j += int(fits[0]) + 1
    return partners


def word_times(partners: Sequence[int], starts: Sequence[int], ends: Sequence[int], first: int, last: int) -> list[tuple[int, int]]:
    """Start and end of each word: those of its partner, or an equal share of the time
    between the paired words around it (``first`` and ``last`` at the edges)."""
    times, i = [], 0
    while i < len(partners):
        if partners[i] >= 0:
            times.append((starts[partners[i]], ends[partners[i]]))
            i += 1
            continue
        stop = next((k for k in range(i, len(partners)) if partners[k] >= 0), len(partners))
        after = starts[partners[stop]] if stop < len(partners) else last
        before = times[-1][1] if times else first
        length, count = max(after - before, 0), stop - i
        cuts = [before + k * length // count for k in range(count + 1)]
        times += zip(cuts, cuts[1:])
        i = stop
    return times


def time_words(texts: DataFrame) -> DataFrame:
    """One row per true word with its time: ``segment_id, recording_id, seq, pos, word,
    start_us, end_us, heard``.

    ``texts`` has one row per segment: ``segment_id, recording_id, seq, start_us,
    end_us``, the array ``true`` of ``word`` (as written) and ``norm`` (as compared), and
    the array ``heard`` of ``norm, start_us, end_us``.  ``heard`` of the result tells
    whether the recogniser heard the word.
    """
    schema = "segment_id long, recording_id string, seq long, pos int, word string, start_us long, end_us long, heard boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for segment in batch.itertuples():
                partners = pair_words([w["norm"] for w in segment.true], [w["norm"] for w in segment.heard])
                starts, ends = ([int(w[edge]) for w in segment.heard] for edge in ("start_us", "end_us"))
                times = word_times(partners, starts, ends, segment.start_us, segment.end_us)
                key = (segment.segment_id, segment.recording_id, segment.seq)
                rows += [(*key, i, segment.true[i]["word"], *times[i], partner >= 0) for i, partner in enumerate(partners)]
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])

    ship_package(texts.sparkSession)
    return texts.mapInPandas(run, schema)


def word_runs(words: DataFrame, key: str, place: str, length: int) -> DataFrame:
    """Each word that ``length - 1`` others follow, with ``run``, the norms of them all.

    ``words`` has ``key``, ``norm`` and ``place``, which counts the words of a key without
    gaps.  A key is cut into blocks that share their edges, so it is no single task.
    """
    size = 1 << 12
    block = F.floor(F.col(place) / size)
    edge = (F.col(place) % size < length - 1) & (block > 0)
    shared = words.withColumn("_block", F.explode(F.when(edge, F.array(block, block - 1)).otherwise(F.array(block))))
    within = Window.partitionBy(key, "_block").orderBy(place)
    following = [F.lead("norm", k).over(within) for k in range(length)]
    runs = shared.withColumn("run", F.array(*following))
    return runs.where((F.col("_block") == block) & F.get("run", F.lit(length - 1)).isNotNull()).drop("_block")


def vote_for_shift(shifts: DataFrame, group: str, voter: str, tolerance: int = TOLERANCE_US) -> DataFrame:
    """The shift that most voters of a group agree on: ``group, n_agreeing, offset_us``.

    ``shifts`` has any number of ``shift_us`` for each voter.  Of the windows of length
    ``tolerance`` that begin at a shift, the one with shifts of the most voters counts,
    then the earliest; ``offset_us`` is the lower median of the shifts in it.

    A window holds a voter if it begins at most ``tolerance`` before one of the voter's
    shifts.  So voters are counted by one sweep over where these stretches open and close.
    """
    earlier = F.lag("shift_us").over(Window.partitionBy(group, voter).orderBy("shift_us"))
    opens = F.greatest(F.col("shift_us") - tolerance, F.coalesce(earlier + 1, F.col("shift_us") - tolerance))
    stretches = shifts.select(group, opens.alias("opens"), (F.col("shift_us") + 1).alias("closes")).where("opens < closes")
    marks = F.explode(F.array(F.struct(F.col("opens").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closes").alias("at"), F.lit(-1).alias("change"))))
    changes = stretches.select(group, marks.alias("m")).groupBy(group, "m.at").agg(F.sum("m.change").alias("change"))
    begins = shifts.select(group, F.col("shift_us").alias("at"), F.lit(0).cast("long").alias("change")).distinct()
    events = changes.withColumn("begins", F.lit(False)).unionByName(begins.withColumn("begins", F.lit(True)))
    swept = rank_in_order(events, [group], ["at", "begins"], block_of(F.col("at"), _SHIFT_BLOCK_US), "voters", weight=F.col("change"))
    best = swept.where("begins").groupBy(group).agg(F.max(F.struct("voters", (-F.col("at")).alias("back"))).alias("best"))
    inside = shifts.join(best, group).where(F.col("shift_us").between(-F.col("best.back"), -F.col("best.back") + tolerance))
    return inside.groupBy(group).agg(
        F.first("best.voters").alias("n_agreeing"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY shift_us)").cast("long").alias("offset_us"),
    )
