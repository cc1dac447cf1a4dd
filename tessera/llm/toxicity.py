"""Toxicity severity by cumulative-link ordinal regression on marker words.

Severity comes in ordered grades 0 < 1 < ... < K.  One weight vector serves all
grades, and K ordered thresholds divide its scores:

    P(grade >= k) = sigmoid(w . x - threshold_k)

so the expected severity is the sum of these probabilities.  The features x say
which markers a text holds, and how long it is: one stray marker means less in a
long text.  Markers are the words and word beginnings that toxic texts use
significantly more or less often than clean ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import WORD_BYTES, text_bytes
from tessera.session import ship_package, stage

# Lengths, in characters, of the word beginnings that can be markers.
STEMS = (4, 5, 6, 7)


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the markers and of the text's length, and the ordered thresholds between grades.

    A word beginning is written with a trailing hyphen.
    """

    weights: dict[str, float]
    length_weight: float
    thresholds: tuple[float, ...]

    def reached(self, score: Column) -> list[Column]:
        """The probability of each grade from 1 up, or of a higher one."""
        return [1 / (1 + F.exp(F.lit(t) - score)) for t in self.thresholds]


def words_of(text: bytes) -> list[str]:
    """The lower-case words of a UTF-8 text."""
    return text.translate(WORD_BYTES).decode("utf-8", "replace").split()


def features_of(words: set[str]) -> set[str]:
    """The words and their beginnings, these with a trailing hyphen."""
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def length_of(words: set[str]) -> float:
    """The length feature: zero for an empty text, growing with the distinct words."""
    return math.log1p(len(words))


def score_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """`docs` with expected severity, most likely grade and verdict.

    Returns every row and column of `docs` plus `severity` (double, 0 to the highest
    grade), `grade` (int) and `toxic` (boolean: grade 1 or higher is more likely
    than not).  Null and empty texts hold no markers and get the base severity.
    Columns of `docs` that bear these names are replaced.
    """
    reached = model.reached(marker_score(docs, model))
    return docs.select(
        *[docs[c] for c in docs.columns if c.lower() not in ("severity", "grade", "toxic")],
        sum(reached).alias("severity"),
        sum((p > 0.5).cast("int") for p in reached).alias("grade"),
        (reached[0] > 0.5).alias("toxic"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of `docs` that are not toxic, with exactly the columns they have."""
    return docs.where(model.reached(marker_score(docs, model))[0] <= 0.5)


def marker_score(docs: DataFrame, model: SeverityModel) -> Column:
    """The summed weights of the distinct markers in each text and of its length."""
    ship_package(docs.sparkSession)
    weights, by_length = model.weights, model.length_weight

    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for text in text_bytes(texts):
            words = set(words_of(text))
            scores.append(sum(weights[m] for m in weights.keys() & features_of(words)) + by_length * length_of(words))
        return pa.array(scores, pa.float64())

    return F.arrow_udf(score, "double")(docs["text"])


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 4_000,
    max_markers: int = 512,
    min_z: float = 6.0,
) -> SeverityModel:
    """Fit the model on labelled documents.

    `labels` has doc_id and `toxic` (0 or 1).  At most `per_class` documents of each
    label are used, picked by a hash of doc_id, and near copies among them count
    once.  A word or beginning is a marker if its document frequencies in the two classes lie
    `min_z` standard errors apart; the strongest `max_markers` are kept.  Labels
    carry no degree, so toxic texts are graded by how densely they hold markers of
    toxicity: 1 up to the median density, 2 above.  Without any toxic or clean
    sample the model calls nothing toxic.
    """
    sample = stage(_sample(docs, labels, per_class), "labelled")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_n, clean_n = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_n or not clean_n:
        return SeverityModel({}, 0.0, (20.0, 21.0))
    share = (F.col("hits") + F.col("misses")) / (toxic_n + clean_n)
    error = F.sqrt(share * (1 - share) * (1 / toxic_n + 1 / clean_n))
    z = (F.col("hits") / toxic_n - F.col("misses") / clean_n) / error
    markers = (
        sample.mapInArrow(_feature_counts, "word string, hits bigint, misses bigint")
        .groupBy("word")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
        .where(share < 1)
        .select("word", z.alias("z"))
        .where(F.abs("z") >= min_z)
        .orderBy(F.desc(F.abs("z")), "word")
        .limit(max_markers)
        .collect()
    )
    index = {r["word"]: k for k, r in enumerate(markers)}
    rows = sample.mapInArrow(partial(_marker_rows, frozenset(index)), "toxic int, length double, found array<string>").collect()
    x = np.zeros((len(rows), len(index) + 1))
    for i, row in enumerate(rows):
        x[i, [index[w] for w in row["found"]]] = 1.0
        x[i, -1] = row["length"]
    toxic = np.array([r["toxic"] for r in rows])
    held = x[:, [k for k, r in enumerate(markers) if r["z"] > 0]].sum(axis=1) / np.maximum(np.expm1(x[:, -1]), 1)
    told = held[(toxic == 1) & (held > 0)]
    grades = toxic + ((toxic == 1) & (held > (np.median(told) if len(told) else 0)))
    weights, thresholds = fit_cumulative_link(x, grades, 2)
    return SeverityModel({w: float(weights[k]) for w, k in index.items()}, float(weights[-1]), tuple(map(float, thresholds)))


def _sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Distinct words of a bounded number of labelled documents, near copies counted once."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    chosen = stage(picked[0].union(picked[1]), "label-sample")
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
    return texts.mapInArrow(_distinct_words, "toxic int, sketch bigint, words array<string>").dropDuplicates(["sketch"]).drop("sketch")


def _distinct_words(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words per text, with one min-hash over runs of five words that most near copies share."""
    for batch in source:
        sketches, words = [], []
        for text in text_bytes(batch.column(1)):
            row = words_of(text)
            runs = (" ".join(row[i : i + 5]) for i in range(max(1, len(row) - 4)))
            sketches.append(min(map(xxhash.xxh64_intdigest, runs)) - (1 << 63))
            words.append(list(set(row)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sketches, pa.int64()), pa.array(words, pa.list_(pa.string()))], ["toxic", "sketch", "words"]
        )


def _feature_counts(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of each batch hold each word or beginning."""
    for batch in source:
        hits, misses = Counter(), Counter()
        for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            (hits if toxic else misses).update(features_of(set(words)))
        seen = list(hits.keys() | misses.keys())
        counts = [pa.array([c[w] for w in seen], pa.int64()) for c in (hits, misses)]
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), *counts], ["word", "hits", "misses"])


def _marker_rows(markers: frozenset[str], source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        sets = [set(words) for words in batch.column(1).to_pylist()]
        found = pa.array([list(features_of(words) & markers) for words in sets], pa.list_(pa.string()))
        lengths = pa.array([length_of(words) for words in sets], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), lengths, found], ["toxic", "length", "found"])


def fit_cumulative_link(
    x: np.ndarray, grades: np.ndarray, highest: int, penalty: float = 1e-5, steps: int = 800, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of a cumulative-link model, by Adam on the mean log loss.

    The thresholds are kept in order by fitting the first one and the logarithms of
    the gaps to the next ones.  `penalty` is the ridge penalty on the weights.
    """
    features = x.shape[1]
    params = np.concatenate([np.zeros(features), [0.0], np.zeros(highest - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:features], np.exp(params[features + 1 :])
        thresholds = params[features] + np.concatenate([[0.0], np.cumsum(gaps)])
        reached = 1 / (1 + np.exp(np.clip(thresholds[None, :] - (x @ weights)[:, None], -60, 60)))
        edges = np.hstack([np.ones((len(x), 1)), reached, np.zeros((len(x), 1))])
        slopes = edges * (1 - edges)
        rows = np.arange(len(x))
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        # d(-log chance) by the score, and by each threshold
        by_score = -(slopes[rows, grades] - slopes[rows, grades + 1]) / chance
        by_threshold = np.zeros(highest)
        np.add.at(by_threshold, grades[grades > 0] - 1, (slopes[rows, grades] / chance)[grades > 0])
        np.add.at(by_threshold, grades[grades < highest], -(slopes[rows, grades + 1] / chance)[grades < highest])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        grad = np.concatenate([x.T @ by_score, [tail[0]], tail[1:] * gaps]) / len(x)
        grad[:features] += penalty * weights
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    thresholds = params[features] + np.concatenate([[0.0], np.cumsum(np.exp(params[features + 1 :]))])
    return params[:features], thresholds
