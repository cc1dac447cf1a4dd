"""Toxicity, text quality and benchmark leaks on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, quality, toxicity

WORDS = "the river runs past old stone houses where people trade bread fish and cloth every single morning of year".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def test_severity_orders_held_out_texts(spark):
    rng = random.Random(1)
    # Made-up insults stand in for toxic words.
    rows = []
    for i in range(600):
        insults = rng.choice([1, 6]) if i % 3 == 0 else 0
        words = prose(rng, 60).split() + [rng.choice(["blorgface", "zunkhead", "zunkheads"]) for _ in range(insults)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), insults))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(n > 0)) for i, _, n in rows if i < 400], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all(found[i].toxic == (n > 0) for i, _, n in rows if i >= 400)
    mild, severe = ([found[i].severity for i, _, n in rows if n == k and i >= 400] for k in (1, 6))
    assert np.mean(severe) > np.mean(mild)
    assert list(model.thresholds) == sorted(model.thresholds)


def test_severity_fit_has_the_least_loss():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 3))
    drawn = x @ [1.5, -0.7, 0.0] + rng.logistic(size=3000)
    grades = (drawn > -0.5).astype(int) + (drawn > 1.0)

    def loss(weights, thresholds):
        """The mean log loss with a ridge penalty, one text after the other."""
        total = 0.0
        for row, grade in zip(x, grades):
            reached = [1.0, *(1 / (1 + np.exp(t - row @ weights)) for t in thresholds), 0.0]
            total -= np.log(reached[grade] - reached[grade + 1])
        return total / len(x) + 1e-5 / 2 * np.sum(np.square(weights))

    weights, thresholds = toxicity.fit_cumulative_link(x, grades, 2)
    assert np.abs(weights - [1.5, -0.7, 0.0]).max() < 0.15
    assert np.abs(thresholds - [-0.5, 1.0]).max() < 0.15
    least = loss(weights, thresholds)
    for k in range(5):
        for step in (-0.02, 0.02):
            moved = np.concatenate([weights, thresholds])
            moved[k] += step
            assert loss(moved[:3], moved[3:]) > least


def test_severity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y")], "doc_id bigint, text string, toxic string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    found = toxicity.score_documents(docs, toxicity.fit_severity(docs, none)).collect()
    assert len(found) == 2 and not any(r.toxic for r in found)


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "x\n\nx\nx ", "a a a a a a a", "a\u00a0b *é* #1 <x>\r\n <x>", "1 2 3 4 5 1 2 3 4 5 6 3 4 5 1 2"]
    texts += ["\n".join(prose(rng, rng.randrange(1, 9)) for _ in range(12)) for _ in range(60)]
    texts += [" ".join(rng.choice("ab") for _ in range(40)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string")
    for r in quality.judge(docs).collect():
        n, *rest, repeated = slow_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest, repeated)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)


def test_outliers_go_and_prose_stays(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(60, 200)), "en", "a" if i % 3 else None, i) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in prose(rng, 90).split()), "en", "a", i) for i in range(30)]
    docs = spark.createDataFrame(rows + junk, "doc_id int, text string, lang string, source string, words int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    expected = {r.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == expected
    assert not any(i >= 1000 for i in expected)
    assert len(expected) >= 290


def test_leaks_equal_brute_force(spark):
    rng = random.Random(4)

    def unique(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    items = [(i, unique(n)) for i, n in enumerate([5, 8, 14, 30, 60, 200, 3])] + [(90, None), (91, "")]
    docs = [(0, None), (1, ""), (2, unique(500))]
    for i, text in items[:7]:
        words = text.split()
        for share in (1.0, 0.9, 0.5):
            docs.append((len(docs), f"{unique(300)} {' '.join(words[: round(len(words) * share)]).upper()}! {unique(50)}"))
    docs.append((len(docs), items[6][1]))
    docs += [docs[3], (None, docs[3][1])]

    def runs(text, width):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    expected = set()
    for i, x in items:
        width = min(5, len((x or "").split()))
        expected |= {(d, i) for d, t in docs if width and len(runs(x, width) & runs(t, width)) >= 0.8 * len(runs(x, width))}
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = decontamination.drop_leaked(frame, benchmark).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(d) for d, _ in docs if d not in {e[0] for e in expected})


def test_short_items_are_found_in_long_texts(spark):
    items = [(1, "What is gravity?"), (2, "gravity"), (3, "two words"), (4, "what is a")]
    texts = ["word " * 400 + "and so, what is\ngravity to you? " + "word " * 400, "What gravity is", "two, words", "two more words", "two"]
    found = decontamination.leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (0, 2), (1, 2), (2, 3)]


def test_a_stock_phrase_makes_no_pairs(spark):
    rng = random.Random(7)
    phrase = "choose the best answer from the list below"
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(600)]
    items = spark.createDataFrame([(i, f"{phrase} {t}") for i, t in enumerate(own)], "item_id int, text string")
    docs = spark.createDataFrame([(i, f"{t if i < 5 else ''} {phrase} {t[::-1]}") for i, t in enumerate(own)], "doc_id int, text string")
    sketch = F.explode(F.slice("shingles", 1, decontamination.SKETCH)).alias("h")
    sketched = decontamination._items(items).select("item", sketch)
    assert sketched.groupBy("h").count().agg({"count": "max"}).first()[0] <= decontamination.COMMON_ITEMS
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()} <= {(i, i) for i in range(5)}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_tables_and_null_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert quality.keep_good(docs).count() == 0
    assert quality.judge(docs).count() == len(rows)
    assert decontamination.drop_leaked(docs, benchmark).count() == len(rows)
