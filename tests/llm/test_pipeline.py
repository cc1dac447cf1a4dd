"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ba be bi bo da de di do fa fe fi fo ga ge gi go".split() for b in "lan mer tin ros kul vep".split()]


def prose(rng, n: int) -> str:
    words = [rng.choice(WORDS) for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 11]).capitalize() for i in range(0, n, 11)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Tables with clean, toxic, repetitive, copied and leaked texts; insults are made up."""
    rng = random.Random(11)
    root = str(tmp_path_factory.mktemp("corpus"))
    fates, texts = {}, {}
    for i in range(900):
        texts[i], fates[i] = prose(rng, 90), "clean"
        if i % 3 == 0:
            fates[i] = "toxic"
            words = texts[i].split()
            for _ in range(8):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "zunkhead"]))
            texts[i] = " ".join(words)
    items = [prose(rng, 30) for _ in range(12)]
    clean = [i for i in texts if fates[i] == "clean"]
    for k, item in enumerate(items):
        texts[1000 + k], fates[1000 + k] = f"{prose(rng, 40)} {item} {prose(rng, 40)}", "leak"
    for k in range(20):
        texts[2000 + k], fates[2000 + k] = texts[clean[k]], "copy"
        texts[3000 + k], fates[3000 + k] = "again and again the same " * 20, "repetitive"
    texts[4000], fates[4000] = None, "empty"
    rows = [(i, t, "en", "web" if i % 4 else None, None, f"{i}", i, "A-original") for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxic string, slot bigint, grade string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(fates[i] == "toxic")) for i in range(600)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, fates


def test_pipeline_keeps_clean_documents_with_their_columns(spark, corpus):
    import corpus_pipeline

    root, fates = corpus
    kept = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in kept}
    assert len(ids) == len(kept)
    assert all((r.toxic, r.slot, r.grade, r.n_chars) == (str(r.doc_id), r.doc_id, "A-original", None) for r in kept)
    assert [r.slot_ for r in kept] == sorted(r.slot_ for r in kept)
    assert {fates[i] for i in ids} == {"clean"}
    assert len(ids) >= 0.98 * sum(f == "clean" for f in fates.values())


def test_empty_corpus(spark, tmp_path):
    import corpus_pipeline

    root = str(tmp_path)
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
