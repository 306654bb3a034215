"""Find licence statements by how well their wording predicts a line.

A candidate line is compressed with each known statement as a raw dictionary: the
statement that saves most bytes explains the line best. The best few are then
confirmed by the exact words in which line and statement differ.
"""

from __future__ import annotations

import difflib
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual one-paragraph statements by licence name.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("reserved", "All rights reserved."),
)
#: A line without any of these, lower case, is no candidate.
CUES = (b"copyright", b"licence", b"license", b"licens", b"permission", b"rights reserved", b"warranty")


def _words(line: str) -> list[str]:
    return line.lower().replace(",", " ").rstrip(".!").split()


@lru_cache(None)
def _compressors() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return [(name, _words(said), zstandard.ZstdCompressor(
        level=9, dict_data=zstandard.ZstdCompressionDict(said.encode(), dict_type=raw)))
        for name, said in STATEMENTS]


@lru_cache(10_000)
def best_statement(line: bytes, confirmed: int = 3, most_different: float = 0.25) -> tuple[str, float, int] | None:
    """(licence, share of bytes saved, differing words) of the statement that a line
    makes, or None. The ``confirmed`` best by compression are compared word by word; the
    closest wins if at most ``most_different`` of its words differ."""
    alone = len(zstandard.ZstdCompressor(level=9).compress(line))
    saved = sorted(((1 - len(c.compress(line)) / alone, name, said) for name, said, c in _compressors()), reverse=True)
    words, found = _words(line.decode("utf-8", "replace")), []
    for share, name, said in saved[:confirmed]:
        same = sum(m.size for m in difflib.SequenceMatcher(None, said, words, autojunk=False).get_matching_blocks())
        different = max(len(said), len(words)) - same
        if different <= most_different * len(said):
            found.append((different, -share, name))
    if not found:
        return None
    different, share, name = min(found)
    return name, -share, different


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep every column and row of ``docs`` and add ``licences``: one entry for each
    line that states a licence, in text order, with ``licence``, ``line`` (from 0),
    ``saved`` and ``n_different``. Null and empty texts have none."""
    entry = pa.struct([("licence", pa.string()), ("line", pa.int32()), ("saved", pa.float64()),
                       ("n_different", pa.int32())])

    @F.arrow_udf("array<struct<licence:string,line:int,saved:double,n_different:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            whole, found = t.as_py() or b"", []
            low = whole.lower()
            if any(cue in low for cue in CUES):
                for i, line in enumerate(whole.split(b"\n")):
                    if any(cue in line.lower() for cue in CUES) and (best := best_statement(line.strip())):
                        found.append({"licence": best[0], "line": i, "saved": best[1], "n_different": best[2]})
            rows.append(found)
        return pa.array(rows, pa.list_(entry))

    return docs.withColumn("licences", scan(F.col(text).cast("binary")))
