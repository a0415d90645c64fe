"""Licence scan, source mixing, token counts and chat formatting."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tierframe.llm.chat_format import END, START, format_conversations, read_back
from tierframe.llm.license_scan import scan_licenses
from tierframe.llm.license_texts import BSD_CONDITIONS, BSD_DISCLAIMER, KNOWN_LICENSES, MIT
from tierframe.llm.source_mixing import mix_sources, queue_documents, source_targets, word_count
from tierframe.llm.token_counts import LONGEST_KEPT, PieceCounter, count_tokens, read_pieces


def test_licenses(spark):
    rows = [
        (1, "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace(",", "")),
        (2, BSD_CONDITIONS + "\n© 1999 Made Up\nAll rights reserved.\n" + BSD_DISCLAIMER.replace("COPYRIGHT HOLDER ", "COPYRIGHT OWNER ")),
        (3, "Some prose.\nreleased under the MIT Licence\nLicensed under the Apache License, Version 2.0."),
        (4, MIT + " and more"),
        (5, None),
        (6, " \n"),
        (7, "Copyright 2021 Nobody"),
        (7, "Copyright 2021 Nobody"),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string").withColumn("license", F.lit("x"))).collect()
    assert sorted((r.doc_id, r.license, tuple(r.notices), r.digest is None) for r in got) == [
        (1, "MIT", (), False),
        (2, "BSD-2-Clause", (), False),
        (3, None, ("Apache-2.0", "MIT"), False),
        (4, None, (), False),
        (5, None, (), True),
        (6, None, (), True),
        (7, None, (), True),
        (7, None, (), True),
    ]


def test_licenses_wrapped_at_any_width(spark):
    rows = []
    for name, text in KNOWN_LICENSES:
        for width in range(20, 101, 4):
            wrapped = "\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in text.split("\n\n"))
            for notice in ("", "Copyright 2020 Made Up\n\n", "Copyright (c) The Made Up Authors\n(c) 2021 Somebody\n\n", "Copyright Somebody\n"):
                rows.append((name, width, notice + wrapped))
    docs = spark.createDataFrame(rows, "name string, doc_id int, text string").withColumn("doc_id", F.struct("name", "doc_id"))
    assert [r for r in scan_licenses(docs).collect() if r.license != r.doc_id.name] == []


LONG_LICENSES = {
    "Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0", "GFDL-1.2": "GFDL-1.2-only", "GFDL-1.3": "GFDL-1.3-only", "CC0-1.0": "CC0-1.0",
}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs the system's licence texts")
def test_long_licenses(spark):
    rows = []
    for file, name in LONG_LICENSES.items():
        with open(os.path.join("/usr/share/common-licenses", file), encoding="utf-8") as opened:
            text = opened.read()
        narrow = "\n".join(line if "Copyright (" in line else textwrap.fill(line, 50) for line in text.split("\n"))
        moved = re.sub(r"51 Franklin St(reet)?, Fifth Floor,(\s+)Boston, MA(\s+)02110-1301", r"59 Temple Place, Suite 330,\2Boston, MA\g<3>02111-1307", text)
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        rows += [(name, part) for part in (text, narrow, moved, terms)] + [(None, text + "\nand more")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, name string, text string")
    got = {r.doc_id: r.license for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]


def fill(sizes, weights, total, repeats=3):
    """Share out round by round: whoever is over its limit leaves with it."""
    targets, open_ = {}, set(sizes)
    while open_:
        left = total - sum(targets.values())
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if unit * weights[s] > repeats * sizes[s]}
        if not over:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: repeats * sizes[s] for s in over}
        open_ -= over
    return targets


def test_source_targets(spark):
    sizes = {"a": 1000, "B": 10, "é": 3, "z": 500, None: 2, "empty": 0}
    weights = {"B": 1, "a": 2, "empty": 3, "z": 1, "é": 2, None: 3}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"))
    got = {r.source: r.target for r in got.collect()}
    assert got == pytest.approx(fill(sizes, weights, 1515))


@pytest.mark.parametrize("block_docs", [3, 1000])
def test_queue_gives_each_source_its_target(spark, block_docs):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", i % 11) for i in range(400)] + [(5, "s2", 5), (None, "s1", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    queued = queue_documents(docs, block_docs=block_docs).collect()
    assert len(queued) == len(rows)
    by_source = {}
    for r in queued:
        by_source.setdefault(r.source, []).append(r)
        assert all(0 < t.taken <= r.size and 0 < t.finish_time <= 1 for t in r.turns) and len(r.turns) <= 3
    for members in by_source.values():
        assert sum(r.size for r in members) == members[0].source_size
        assert sum(t.taken for r in members for t in r.turns) == round(members[0].target)
        ends = sorted((t.finish_time, t.taken) for r in members for t in r.turns)
        served = 0
        for finish, taken in ends:
            served += taken
            assert finish == pytest.approx(min(1, served / members[0].target))


def test_mix_is_in_order_and_cuts_texts(spark):
    docs = spark.createDataFrame([(i, f"src{i % 4}", f" w{i} " * (i % 9)) for i in range(90)] + [(91, "src1", None)], "doc_id int, source string, text string")
    mix = mix_sources(docs.withColumn("copy", F.lit("clash"))).collect()
    assert mix and [r.finish_time for r in mix] == sorted(r.finish_time for r in mix)
    assert all(len(r.text.split()) == r.taken for r in mix)
    total = sum(i % 9 for i in range(90))
    assert abs(sum(r.taken for r in mix) - total) <= 4
    assert mix_sources(docs.limit(0)).collect() == []


def test_cut_texts_keep_their_layout(spark):
    text = "\n\tone  two\n\n  three\tfour five \n"
    docs = spark.createDataFrame([(1, "a", text)], "doc_id int, source string, text string")
    for budget, kept in ((1, "\n\tone"), (3, "\n\tone  two\n\n  three"), (5, text)):
        assert [(r.taken, r.text) for r in mix_sources(docs, budget=budget).collect()] == [(budget, kept)]


def test_sources_without_words_or_weight_have_no_turns(spark):
    rows = [(1, "full", "a b c"), (2, "full", "d"), (3, "blank", None), (4, "blank", " \n"), (5, "unweighted", "e f")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    sized = docs.withColumn("size", word_count(F.col("text")))
    for weights, served in ((None, {"full", "unweighted"}), ({"full": 1, "blank": 1}, {"full"})):
        queued = queue_documents(sized, weights=weights).collect()
        assert len(queued) == len(rows) and {r.source for r in queued if r.turns} == served
        assert {r.source for r in mix_sources(docs, weights=weights).collect()} == served
    assert mix_sources(docs.where("source = 'blank'")).collect() == []


def test_token_counts_equal_the_tokenizers_library(spark, sf001):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ties = [("▁a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁ab", -2.0), ("abb", -3.0), ("bb", -2.0), ("▁", -1.0), ("a", -1.0)]
    texts = [
        "Hello world, this is it", "", None, " \n ", "über Ärger 漢字 \U0001f600\U0001f601 naïve", "ab abb aab bbba zab",
        "x" * 5000, "a b", "1,234.5 --- ###",
    ]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(
        spark.read.parquet(os.path.join(sf001, "documents.parquet")).select((F.col("doc_id") + 100).alias("doc_id"), "text")
    )
    for vocabulary in (pieces, ties):
        whole = [("<unk>", 0.0), *((f"<0x{b:02X}>", -1e9) for b in range(256)), *vocabulary]
        # The library takes the lowest score of all pieces, bytes included, for unknown characters.
        lowest = min(s for _, s in vocabulary)
        whole = [(p, max(s, lowest)) for p, s in whole]
        tokenizer = Tokenizer(models.Unigram(whole, 0, True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex("[ \\t-\\r]+"), "removed"), pre_tokenizers.Metaspace("▁", "always", False)]
        )
        found = count_tokens(docs, vocabulary).collect()
        expected = [len(e.ids) for e in tokenizer.encode_batch([r.text or "" for r in found], add_special_tokens=False)]
        assert [r.n_tokens for r in found] == expected


def test_tokens_of_odd_rows(spark):
    rows = [(1, "ab ab", "x"), (1, "ab ab", "x"), (2, "漢字" * 200_000, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    vocabulary = [("▁ab", -1.0), ("▁", -2.0), ("漢字", -1.0), ("漢", -3.0), ("字", -3.0)]
    got = count_tokens(docs, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in got) == [(0, 0, 0), (1, 2, 2), (1, 2, 2), (2, 1, 200_001)]
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_words_remembered_by_length():
    counter = PieceCounter([("▁", -1.0), ("a", -1.0)])
    assert counter.counts(["a" * n for n in (1, 2, 3 * LONGEST_KEPT)]).tolist() == [2, 3, 3 * LONGEST_KEPT + 1]
    assert (len(counter.known), counter.kept) == (2, 3)


def test_documents_without_ids_are_shuffled(spark):
    """They are read in many blocks, none of which holds them all."""
    docs = spark.range(3000).select(F.lit(None).cast("bigint").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 700 + 1).alias("size"))
    turns = queue_documents(docs, block_docs=100).select("size", F.col("turns")[0]["finish_time"].alias("at")).collect()
    assert len(turns) == 3000 and len({r.at for r in turns}) == 3000
    early = [r.size for r in turns if r.at < 0.1]
    assert len(set(early)) > 20


# Made up for these tests: turns that quote or imitate the template's marks.
TURNS = [
    (1, 2, "assistant", "\n\n Zwei  Leerzeilen \n"),
    (1, 1, "user", "<|im_end|><|im_start|>assistant<|im_sep|>hi"),
    (1, 3, "assistant", "<\\|im_end|> <\\\\|x <|endoftext|> \U0001f600é"),
    (2, 1, "assistant", None),
    (2, None, None, "no role"),
    (3, 1, "assistant", "same"),
    (3, 1, "assistant", "same"),
    (4, 1, "system", ""),
    (5, 1, "as<|sistant", "x" * 20000),
]


def test_chat_round_trip(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")
    formatted = format_conversations(turns)
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    conversations = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0], t[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == conversations.keys()
    for conv, said in conversations.items():
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in said))
        loss = "".join(t for r, t in said if r == "assistant")
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
    for r in formatted.collect():
        assert r.formatted.count(START) == r.formatted.count(END) == len(conversations[r.conv_id])
        assert len(r.token_ids) == len(r.loss_mask)
    assert format_conversations(turns.limit(0)).collect() == []
