"""File readers against plain-Python parsers written as line scanners."""

from __future__ import annotations

import json
import os
import re

import pytest

from tests.compare import duckdb_rows

KINDS = {"textgrid": "textgrid", "vtt": "vtt", "txt": "tier_table", "ctm": "ctm", "json": "asr_json"}


def _us(x):
    try:
        return int(round(float(x) * 1_000_000))
    except (TypeError, ValueError):
        return None


def _files(data_dir):
    _, rows = duckdb_rows("SELECT file_id, path, length, content FROM raw_files", data_dir)
    out = []
    for fid, path, length, content in rows:
        name = path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[1].lower() if "." in name else ""
        stem = name.rsplit(".", 1)[0] if "." in name else name
        out.append(dict(file_id=fid, path=path, length=length, content=bytes(content), name=name,
                        kind=KINDS.get(ext, "other"), rec=re.sub(r"_chunk[0-9]{2}$", "", stem)))
    return out


def _utf8(b):
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _lines(text):
    if text.endswith("\n"):
        text = text[:-1]
        if text.endswith("\r"):
            text = text[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]


def _decode_table(b):
    if b[:2] in (b"\xff\xfe", b"\xfe\xff"):
        try:
            return b.decode("utf-16"), "UTF-16"
        except UnicodeDecodeError:
            return None, "UTF-16"
    t = _utf8(b)
    return (t, "UTF-8") if t is not None else (b.decode("latin-1"), "ISO-8859-1")


def _field(values, header, name):
    i = header.index(name)
    return values[i] if i < len(values) else None


def _reason(f):
    if f["name"].startswith("."):
        return "hidden"
    if f["name"].startswith("_"):
        return "temporary"
    if f["length"] <= 0:
        return "empty"
    if f["kind"] == "other":
        return "unknown_kind"
    if f["kind"] != "tier_table" and _utf8(f["content"]) is None:
        return "bad_encoding"
    if f["kind"] == "tier_table":
        text, _ = _decode_table(f["content"])
        if text is None:
            return "bad_encoding"
        header = _lines(text)[0].split("\t")
        if any(n not in header for n in ("tmin", "tier", "text", "tmax")):
            return "bad_header"
    if f["kind"] == "asr_json":
        try:
            obj = json.loads(f["content"].decode("utf-8"))
            if not isinstance(obj, dict) or not isinstance(obj.get("segments"), list):
                return "bad_json"
        except ValueError:
            return "bad_json"
    return None


def _textgrid(text):
    """Character scanner over key = value lines; quoted values may span lines."""
    rows, tier, seq, pending, i = [], -1, -1, {}, 0
    in_intervals = False
    while i < len(text):
        eol = text.find("\n", i)
        eol = len(text) if eol < 0 else eol
        head = text[i:eol]
        value = None
        if " = " in head:
            key = head.split(" = ", 1)[0].strip()
            i = i + head.index(" = ") + 3
            if text[i] == '"':
                j, buf = i + 1, []
                while True:
                    if text[j] == '"' and j + 1 < len(text) and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                    elif text[j] == '"':
                        break
                    else:
                        buf.append(text[j])
                        j += 1
                value, i = "".join(buf), j + 1
            else:
                value, i = head.split(" = ", 1)[1].strip(), eol
        else:
            key, i = head.strip(), eol
        j = text.find("\n", i)
        i = len(text) if j < 0 else j + 1
        if re.fullmatch(r"item \[\d+\]:", key):
            tier, seq, in_intervals = tier + 1, -1, False
        elif re.fullmatch(r"intervals \[\d+\]:", key):
            seq, pending, in_intervals = seq + 1, {}, True
        elif key == "name" and tier >= 0 and not in_intervals:
            pending["tier"] = value
            name = value
        elif in_intervals and key in ("xmin", "xmax", "text"):
            pending[key] = value
            if key == "text":
                rows.append((tier, name, seq, _us(pending["xmin"]), _us(pending["xmax"]), value))
    return rows


def _vtt(text):
    timing = re.compile(r"^(\d{2}):(\d{2}):(\d{2})\.(\d{1,3})$")

    def t(s):
        m = timing.match(s)
        if not m:
            return None
        h, mi, se, f = m.groups()
        return ((int(h) * 3600 + int(mi) * 60 + int(se)) * 1000 + int(f.ljust(3, "0"))) * 1000

    def times(line):
        if "-->" not in line:
            return None
        left, right = line.split("-->", 1)
        parts = right.split()
        a, b = t(left.strip()), t(parts[0] if parts else "")
        return (a, b) if a is not None and b is not None else None

    cues, cur = [], None
    for line in _lines(text):
        tt = times(line)
        if tt:
            cur = [tt, [], True]
            cues.append(cur)
        elif cur and cur[2]:
            if line.strip() == "":
                cur[2] = False
            else:
                cur[1].append(line)
    out = []
    for seq, ((a, b), body, _) in enumerate(cues):
        raw = "\n".join(body).strip()
        out.append((seq, a, b, raw))
    return out


@pytest.fixture(scope="module")
def files(sf001):
    return _files(sf001)


def test_utf16_validity_finds_unpaired_surrogates(spark):
    from tierframe.sources.files import valid_utf16

    # Made-up byte strings: a byte-order mark, then code units.
    cases = [
        ("FFFE" "4100" "3DD8" "00DE" "4200", True),   # little-endian surrogate pair
        ("FFFE" "4100" "3DD8" "4200", False),         # high surrogate alone
        ("FFFE" "00DE" "4100", False),                # low surrogate alone
        ("FFFE" "3DD8", False),                       # high surrogate at the end
        ("FEFF" "0041" "D83D" "DE00", True),          # big-endian pair
        ("FEFF" "DE00" "D83D", False),                # pair in the wrong order
        ("FFFE" "41", False),                         # odd number of bytes
        ("4142", None),                               # no byte-order mark
    ]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _ in cases], "content binary")
    assert [r[0] for r in df.select(valid_utf16()).collect()] == [ok for _, ok in cases]
