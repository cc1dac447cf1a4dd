"""Reversible line removal against a plain dictionary of lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import lines
from tessera.llm.cuckoo import CAPACITY, CuckooFilter

SCHEMA = "doc_id bigint, text string, drops string"


def key(line: str) -> str:
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line)
    return "".join(c.lower() if c.isascii() else c for c in line)


def by_hand(docs):
    holders = defaultdict(set)
    for doc_id, text, _ in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    found = []
    for doc_id, text, _ in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if min(holders[key(x)], default=doc_id) == doc_id]
        found.append((doc_id, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(found)


def made_up(seed: int, ids) -> list[tuple]:
    rng = random.Random(seed)
    stock = [f"Line number {i} of the stock" for i in range(60)] + ["", "short", "nine char", "ten chars!", "ÄÖÜäöüßéèê", "x" * 50_000]
    docs = []
    for i in ids:
        own = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(stock)) + rng.choice(["", "\r", " \x0b"])
               for _ in range(rng.randrange(9))]
        own += [f"only here {seed} {i}", "A line that every document holds"]
        docs.append((i, "\n".join(own), None))
    return docs


def result(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_lines_stay_with_their_first_document(spark, scratch):
    docs = made_up(1, range(150)) + [(500, None, "a"), (501, "", None), (502, "\n\n", None)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(7)
    assert result(lines.drop_repeated_lines(frame, f"{scratch}/index")) == by_hand(docs)


@pytest.mark.parametrize("capacity", [40, CAPACITY])
def test_additions_and_removals_equal_a_fresh_index(spark, scratch, capacity, monkeypatch):
    monkeypatch.setattr(lines, "CAPACITY", capacity)  # a small one makes the shards double on the way
    first, second, third = made_up(1, range(0, 80, 2)), made_up(2, range(1, 81, 2)), made_up(3, range(0, 20, 2))
    index = lines.LineIndex(spark, f"{scratch}/index")
    index.add(spark.createDataFrame(first, SCHEMA))
    index.add(spark.createDataFrame(second, SCHEMA))
    both = spark.createDataFrame(first + second, SCHEMA)
    assert result(index.clean(both)) == by_hand(first + second)
    index.remove(spark.createDataFrame([(i,) for i in [*range(0, 80, 2), 999, None]], "doc_id bigint"))
    assert result(index.clean(spark.createDataFrame(second, SCHEMA))) == by_hand(second)
    index.add(spark.createDataFrame(third, SCHEMA))  # some ids come back with other texts
    left = second + third
    assert result(index.clean(spark.createDataFrame(left, SCHEMA))) == by_hand(left)


def test_filters_forget_removed_lines(spark, scratch):
    index = lines.LineIndex(spark, f"{scratch}/index")
    index.add(spark.createDataFrame([(1, "a line of its own\na shared line", None), (2, "a shared line", None)], SCHEMA))

    def entries() -> int:
        filters = index._filters(index._changes()).collect()
        return sum(int((CuckooFilter(r["filter"]).table > 0).sum()) for r in filters)

    assert entries() == 2
    index.remove(spark.createDataFrame([(1,)], "doc_id bigint"))
    assert entries() == 1
    index.remove(spark.createDataFrame([(2,)], "doc_id bigint"))
    assert entries() == 0


def test_empty_tables_and_repeated_rows(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert lines.drop_repeated_lines(none, f"{scratch}/none").count() == 0
    text = "one and the same line"
    docs = spark.createDataFrame([(None, text, None), (None, text, None), (5, text, "a"), (5, text, "b"), (6, text, None)], SCHEMA)
    found = sorted((r.doc_id or 0, r.n_dropped) for r in lines.drop_repeated_lines(docs, f"{scratch}/some").collect())
    assert found == [(0, 0), (0, 0), (5, 0), (5, 0), (6, 1)]


def test_cuckoo_filter_holds_and_forgets():
    rng = np.random.default_rng(1)
    prints, buckets = rng.integers(1, 1 << 16, CAPACITY), rng.integers(0, 1 << 16, CAPACITY)
    lesser = np.minimum(buckets, CuckooFilter.other(buckets, prints))
    entries = np.unique(np.column_stack([lesser, prints]), axis=0)
    members = CuckooFilter()
    for part in np.array_split(entries, 5):
        members.add(*part.T)
    members = CuckooFilter(members.to_bytes())
    assert members.holds(*entries.T).all()
    members.remove(*entries[::2].T)
    assert members.holds(*entries[1::2].T).all() and not members.holds(*entries[::2].T).any()
    assert (members.table > 0).sum() == len(entries[1::2])
