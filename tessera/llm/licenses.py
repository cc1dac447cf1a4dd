"""Short license notices in texts, found even with a few typing errors.

A notice that occurs with up to k edits still holds at least one of its k + 1 pieces
unchanged.  One pass over the text finds all pieces of all notices; around each piece a
regular expression with bounded errors looks for the whole notice and reports
where it stands and how many edits it took.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.shared import WORD_BYTES, text_bytes
from tessera.session import ship_package


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, the label it stands for, and the edits it may contain."""

    label: str
    phrase: str
    edits: int = 0


# Phrases that must stand word for word.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Longer notices, about one edit allowed in ten characters.
NOTICES = (
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person", 5),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)
_SPAN = pa.struct([
    ("label", pa.string()), ("phrase", pa.string()), ("exact", pa.bool_()), ("word", pa.int64()),
    ("start", pa.int64()), ("stop", pa.int64()), ("edits", pa.int64()),
])


@cache
def _finder(notices: tuple[Notice, ...]) -> tuple[ahocorasick.Automaton, dict[Notice, regex.Pattern]]:
    """What finds the pieces, and the patterns that verify whole notices."""
    pieces: dict[str, list[tuple[Notice, int]]] = {}
    for notice in notices:
        text = notice.phrase if notice.edits else f" {notice.phrase} "
        cuts = np.linspace(0, len(text), notice.edits + 2).astype(int).tolist()
        for a, b in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(text[a:b], []).append((notice, a))
    automaton = ahocorasick.Automaton()
    for piece, uses in pieces.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    fuzzy = {n: regex.compile(f"(?e)(?:{regex.escape(n.phrase)}){{e<={n.edits}}}") for n in notices if n.edits}
    return automaton, fuzzy


def scan(text: bytes, notices: tuple[Notice, ...]) -> tuple[int, list[dict]]:
    """The number of words, and the spans of all notices by place.

    Offsets count characters in the words joined by single spaces.
    """
    words = text.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    automaton, fuzzy = _finder(notices)
    spans: set[tuple] = set()
    windows: dict[Notice, list[list[int]]] = {}
    for end, (length, uses) in automaton.iter(line):
        for notice, offset in uses:
            start = end + 1 - length - offset
            if not notice.edits:
                spans.add((start, start + len(notice.phrase), notice, 0))
                continue
            a, b = max(0, start - notice.edits), start + len(notice.phrase) + notice.edits
            held = windows.setdefault(notice, [])
            if held and a <= held[-1][1]:  # one search for pieces that lie together
                held[-1][0], held[-1][1] = min(a, held[-1][0]), max(b, held[-1][1])
            else:
                held.append([a, b])
    for notice, held in windows.items():
        for a, b in held:
            for m in fuzzy[notice].finditer(line, a, min(b, len(line))):
                lead = len(m[0]) - len(m[0].lstrip())
                spans.add((m.start() - 1 + lead, m.end() - 1, notice, sum(m.fuzzy_counts)))
    if not spans:
        return len(words), []
    starts = np.cumsum([0, *(len(w) + 1 for w in line.split(" ")[1:-1])])
    return len(words), [
        {"label": n.label, "phrase": n.phrase, "exact": not n.edits, "edits": edits, "start": a, "stop": b,
         "word": int(np.searchsorted(starts, a, "right")) - 1}
        for a, b, n, edits in sorted(spans, key=lambda s: (s[0], s[1], s[2].label, s[2].phrase))
    ]


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """License notices in every text.

    Returns one row per row of `docs`: doc_id, n_words, and spans, an array with label,
    phrase, exact (whether the phrase must stand word for word), word (the
    index of the first word), start and stop (characters in the normalised text)
    and edits.  Words are runs of letters and digits, A-Z as a-z.  Null and empty
    texts have no words and no spans.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "struct<label string, phrase string, exact boolean, word bigint, start bigint, stop bigint, edits bigint>"
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan_batches, notices), f"doc_id {kind}, n_words bigint, spans array<{span}>"
    )


def _scan_batches(notices: tuple[Notice, ...], source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        found = [scan(t, notices) for t in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(_SPAN))],
            ["doc_id", "n_words", "spans"],
        )
