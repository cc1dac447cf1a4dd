"""Choose the documents that look most like a target collection, by importance resampling.

Texts are reduced to runs of one and two words, hashed into BUCKETS buckets.  A
bucket's gain says how much more common it is in the target than in the corpus, and a
document's weight is the mean gain of its features.  Adding seeded Gumbel noise to
the weights and taking the highest scores draws documents without replacement, in
proportion to their importance.

The counts are bit-sliced: bit `b` of plane `j` is bit `j` of the document's count in bucket
`b`.  The gains are sliced alike, in two's complement.  The sum of counts times gains is then
the sum of popcounts of the planes ANDed in pairs, each times its power of two.  That is exact,
and a document costs a few dozen word-wide operations per plane, however long it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import WORD_BYTES, text_bytes
from tessera.session import number_rows, ship_package, stage

BUCKETS = 10_000
# Bytes of a plane: one bit per bucket, filled up to whole 64-bit words.
_PLANE = -(-BUCKETS // 64) * 8
_BLOCK = 1 << 16


def bucket_counts(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text and how many of its features fall in each bucket."""
    words = text.translate(WORD_BYTES).split()
    counts = np.zeros(8 * _PLANE, np.int64)
    before: list[int] = []
    for at in range(0, len(words), _BLOCK):
        block = words[at : at + _BLOCK]
        singles = list(map(crc32, block))
        firsts = before + singles  # a checksum can be carried on: that of "a b" is that of " b" from that of "a"
        seconds = block[1 - len(before) :]
        pairs = list(map(crc32, [b" " + w for w in seconds], firsts))
        hashes = np.array(singles + pairs, np.uint32)
        counts += np.bincount(hashes % BUCKETS, minlength=len(counts))
        before = singles[-1:]
    return len(words), counts


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest `bits` bits of every value as one row of packed bits each."""
    return np.packbits((values >> np.arange(bits)[:, None] & 1).astype(np.uint8), axis=1, bitorder="little")


def weighted_sum(counts: np.ndarray, gains: np.ndarray) -> int:
    """The sum of counts times gains over all buckets, from their planes.

    `counts` are planes of unsigned numbers, `gains` planes in two's complement.
    """
    ones = np.bitwise_count(counts.view(np.uint64)[:, None] & gains.view(np.uint64)[None]).sum(axis=2, dtype=np.int64)
    powers = 1 << np.arange(len(gains))
    powers[-1] *= -1
    return int((1 << np.arange(len(counts))) @ ones @ powers)


def _slice_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        words, planes = [], []
        for text in text_bytes(batch.column(1)):
            n, counts = bucket_counts(text)
            words.append(n)
            planes.append(to_planes(counts, int(counts.max()).bit_length()).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words, pa.int64()), pa.array(planes, pa.binary())], ["id", "n_words", "planes"]
        )


def sliced(texts: DataFrame, key: str) -> DataFrame:
    """Every row's feature counts, as (id, n_words, planes); null texts have none."""
    ship_package(texts.sparkSession)
    kind = texts.schema[key].dataType.simpleString()
    rows = texts.select(F.col(key).alias("id"), "text").mapInArrow(_slice_batches, f"id {kind}, n_words bigint, planes binary")
    return stage(rows, "feature-planes", compression="zstd")  # planes are mostly zeros


def _total_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(8 * _PLANE, np.int64)
    for batch in source:
        for planes in batch.column(0).to_pylist():
            bits = np.frombuffer(planes, np.uint8).reshape(-1, _PLANE)
            for j, plane in enumerate(np.unpackbits(bits, axis=1, bitorder="little")):
                total += plane.astype(np.int64) << j
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])


def bucket_totals(rows: DataFrame) -> np.ndarray:
    """How many features of all rows fall in each bucket."""
    found = rows.select("planes").mapInArrow(_total_batches, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(8 * _PLANE, np.int64)
    for bucket, n in found.collect():  # one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of smoothed shares in target and corpus, rounded down, per bucket."""
    s, t = int(corpus.sum()), int(target.sum())
    gains = [
        math.floor(1000 * math.log((int(b) + 1) * (s + BUCKETS) / ((int(a) + 1) * (t + BUCKETS))))
        for a, b in zip(corpus[:BUCKETS], target[:BUCKETS], strict=True)
    ]
    return np.array(gains + [0] * (8 * _PLANE - BUCKETS), np.int64)


def _weigh_batches(gains: np.ndarray, source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        features, weights = [], []
        for words, planes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            n = max(2 * words - 1, 0)
            features.append(n)
            weights.append(weighted_sum(np.frombuffer(planes, np.uint8).reshape(-1, _PLANE), gains) // n if n else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(features, pa.int64()), pa.array(weights, pa.int64())],
            ["id", "n_words", "n_features", "weight"],
        )


def gumbel(key: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number, rounded down, that depends on the seed and the key alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("bigint")


def resample(
    docs: DataFrame, target: DataFrame, target_id: str, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Score all documents and draw `percent` of those with at least `min_words` words.

    Returns one row per row of `docs`: doc_id, n_words, n_features, weight, score and rank (1
    for the highest score, null if not drawn).  Ties go to the smaller doc_id.  Null and empty
    texts have no features, weight 0 and are drawn only if `min_words` is 0.  Rows that
    repeat are scored alike and ranked one after another; a null doc_id comes before others.
    An empty target makes every bucket's gain depend on the corpus alone.
    """
    rows = sliced(docs, "doc_id")
    gains = bucket_gains(bucket_totals(rows), bucket_totals(sliced(target, target_id)))
    bits = max(int(np.abs(gains).max()).bit_length() + 1, 2)
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(
        partial(_weigh_batches, to_planes(gains, bits)), f"id {kind}, n_words bigint, n_features bigint, weight bigint"
    )
    scored = stage(weighed.withColumn("score", F.col("weight") + gumbel(F.col("id"), seed)), "scores")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ordered = number_rows(scored.orderBy(eligible.desc(), F.col("score").desc(), "id"), "place")
    return ordered.select(
        F.col("id").alias("doc_id"), "n_words", "n_features", "weight", "score",
        F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"),
    )
