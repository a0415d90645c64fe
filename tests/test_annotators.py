"""Annotators' files, tiers added to TextGrids, and odd deliveries."""

from __future__ import annotations

import csv
import io
import os
import re
from tierframe.sources.coding_csv import read_coding_csv

FILES = "file_id long, path string, length long, content binary"
INTERVALS = "recording_id string, tier_idx int, seq long, start_us long, end_us long, text string"


def files_of(spark, contents):
    rows = [(i, path, len(body), bytearray(body)) for i, (path, body) in enumerate(contents.items())]
    return spark.createDataFrame(rows, FILES)


# Made up: texts that look like values and structure.
SHORT = '''File type = "ooTextFile"
Object class = "TextGrid"

0
2.5
<exists>
3
"IntervalTier"
"A ""b"" 7"
0
2.5
2
0
1.25
"item [1]: 12
<exists> ""q"""
1.25
2.5
""
"TextTier"
"points"
0
2.5
1
1
"x"
"IntervalTier"
"empty"
0
2.5
0
'''


def test_quoted_sheet_headers(spark):
    body = b'c.ordinal,c.onset,c.offset,"c.a,b","c.say ""x"""\n1,0,5,v,"w,z"\n'
    [cell] = read_coding_csv(files_of(spark, {"CS_1_IDS.csv": body})).collect()
    assert cell.codes == {"a,b": "v", 'say "x"': "w,z"}
