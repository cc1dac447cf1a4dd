"""Text quality: fixed rules on repetition, and robust multivariate outliers.

Beyond the fixed rules, a document is judged by a vector of transformed statistics
(word length, symbols, capitals, punctuation, words said twice running).  For every language and source the
centre and covariance of that vector are estimated by minimum covariance
determinant: start from medians, then repeatedly re-estimate both from the documents
nearest to the centre, so outliers cannot hide each other.  Documents at a large
Mahalanobis distance are rejected.

Everything runs in DataFrame functions; the linear algebra is written out as column
expressions over a handful of statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import free_name, run_hashes, word_hashes
from tessera.session import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
# Share of each group that the estimates rest on.
CORE = 0.75
# Rounds of re-estimation; the determinant can only fall and settles quickly.
ROUNDS = 3
# Documents' worth of the overall estimate that is mixed into each group's own.
PRIOR_DOCS = 200.0
# Words' worth of typical text that is mixed into each document's shares.
PRIOR_WORDS = 30.0
# Smallest standard deviation that counts, per statistic: smaller differences never matter.
FLOOR = 0.03
# Squared Mahalanobis distance, scaled to a median of CHI2_MEDIAN, above which a document is an outlier.
CUTOFF = 60.0
# Median of the chi-squared distribution with as many degrees of freedom as FEATURES.
CHI2_MEDIAN = 4.351
FEATURES = ("word_length", "symbols", "capitals", "marks", "stutters")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_counts(docs: DataFrame, text: str = "text") -> tuple[DataFrame, dict[str, str]]:
    """`docs` plus counts of each text, and the names of the added columns.

    n_words; word_chars (characters in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words
    inside five-word windows that occur more than once); n_capitals, n_marks and
    n_stutters (capital letters, punctuation, words equal to the one before).  A null text has none of anything.
    """
    names = {c: free_name(docs, c) for c in (*_COUNTS, "n_capitals", "n_marks", "n_stutters", "words", "hashed", "runs")}
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn(names["words"], F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    hashed = split.withColumn(names["hashed"], word_hashes(F.col(names["words"])))
    hashed = hashed.withColumn(names["runs"], run_hashes(F.col(names["hashed"]), WINDOW))
    words = F.col(names["hashed"])
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    counted = hashed.select(
        *[F.col(c) for c in docs.columns],
        F.size(names["words"]).cast("long").alias(names["n_words"]),
        F.length(F.array_join(names["words"], "")).cast("long").alias(names["word_chars"]),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias(names["n_symbols"]),
        F.aggregate(
            F.array(lines), F.lit(0), lambda total, x: total + F.size(x) - F.size(F.array_distinct(x))
        ).cast("long").alias(names["n_dup_lines"]),
        _covered_words(F.col(names["runs"])).cast("long").alias(names["n_repeat_words"]),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias(names["n_capitals"]),
        F.regexp_count(body, F.lit("[.,;:!?]")).alias(names["n_marks"]),
        F.size(F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False)))).alias(names["n_stutters"]),
    )
    return counted, names


def _covered_words(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""

    def places(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twin = F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
            return F.array_sort(F.transform(twin, lambda x: x["i"]))

        return F.flatten(F.transform(F.array(ordered), repeated))  # the outer array binds `ordered` to a name

    def covered(h: Column) -> Column:
        state = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            places(h), state,
            lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))


def base_failed(names: dict[str, str]) -> Column:
    """The fixed rules: too few words, or too large a share of them repeated."""
    n = F.col(names["n_words"])
    return (n < MIN_WORDS) | (100 * F.col(names["n_repeat_words"]) > MAX_REPEAT_PERCENT * n)


def _features(names: dict[str, str]) -> list[Column]:
    """The transformed statistics, in the order of FEATURES."""
    words, chars = F.col(names["n_words"]) + PRIOR_WORDS, F.col(names["word_chars"]) + 5 * PRIOR_WORDS

    def angle(part: Column, whole: Column) -> Column:  # evens out the variance of a share
        return F.asin(F.sqrt(F.least(F.lit(1.0), part / whole)))

    return [
        F.log(chars / words),
        angle(F.col(names["n_symbols"]), chars),
        angle(F.col(names["n_capitals"]), chars),
        angle(F.col(names["n_marks"]), chars),
        angle(F.col(names["n_stutters"]), words),
    ]


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document with its counts and verdict.

    Returns one row per row of `docs`: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and outlier_distance (null if the
    fixed rules already failed it).  Null languages and sources form groups of
    their own.  Null and empty texts fail for want of words.
    """
    counted, names = with_counts(docs.select("doc_id", "lang", "source", text), text)
    slim = stage(
        counted.select(
            "doc_id", "lang", "source", *[F.col(names[c]).alias(c) for c in _COUNTS],
            base_failed(names).alias("base_failed"), F.array(*_features(names)).alias("x"),
        ),
        "text-counts",
    )
    distance = F.when(~F.col("base_failed"), _distance())
    judged = _with_estimates(slim, estimate(slim.where("not base_failed"))).withColumn("outlier_distance", distance)
    kept = ~F.col("base_failed") & (F.coalesce("outlier_distance", F.lit(0.0)) <= CUTOFF)
    return judged.select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"), "outlier_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the fixed rules and are no outliers, with all their columns.

    The first pass over the texts fits the estimates, the second applies them row by
    row, so texts are never shuffled and repeated or null ids do no harm.
    """
    counted, names = with_counts(docs)
    failed, vector = free_name(docs, "failed"), free_name(docs, "x")
    measured = counted.select(*docs.columns, base_failed(names).alias(failed), F.array(*_features(names)).alias(vector))
    slim = stage(measured.select("lang", "source", F.col(failed).alias("failed"), F.col(vector).alias("x")), "text-statistics")
    judged = _with_estimates(measured, estimate(slim.where("not failed")))
    # One condition, not two: Spark would move a separate test of `failed` down and count every text twice.
    passes = F.when(F.col(failed), False).otherwise(F.coalesce(_distance(vector), F.lit(0.0)) <= CUTOFF)
    return judged.where(passes).select(*docs.columns)


def estimate(slim: DataFrame) -> DataFrame:
    """Centre, whitening matrix and scale per (lang, source).

    `slim` has lang, source and the vector x.  The result has one row per group:
    est_lang, est_source, centre, whiten (the inverse Cholesky factor of the covariance,
    its lower triangle by rows) and scale.  Groups
    may hold any number of rows: only sums and quantile sketches are gathered.
    """
    p = range(len(FEATURES))
    middle = slim.groupBy("lang", "source").agg(*[F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in p])
    overall = slim.agg(*[F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.75))).alias(f"q{i}") for i in p])
    # First guess: medians, with overall quartile ranges as independent spreads.
    width = [F.greatest((F.col(f"q{i}")[1] - F.col(f"q{i}")[0]) / 1.349, F.lit(FLOOR)) for i in p]
    start = [1 / width[i] if i == j else F.lit(0.0) for i in p for j in range(i + 1)]
    guess = middle.crossJoin(F.broadcast(overall)).select(  # `overall` is a single row
        F.col("lang").alias("est_lang"), F.col("source").alias("est_source"),
        F.array(*[F.col(f"m{i}") for i in p]).alias("centre"), F.array(*start).alias("whiten"), F.lit(1.0).alias("scale"),
    )
    now = stage(guess, "estimates")
    for _ in range(ROUNDS):
        now = stage(_refine(slim, now), "estimates")
    near = _with_estimates(slim, now).groupBy("est_lang", "est_source").agg(F.percentile_approx(_distance(), 0.5).alias("typical"))
    return stage(
        _same_group(now, near).select("est_lang", "est_source", "centre", "whiten",
                                      F.greatest(F.lit(1.0), F.col("typical") / CHI2_MEDIAN).alias("scale")),
        "estimates",
    )


def _same_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join by group, with the keys of `left`; a null language or source equals another null."""
    right = right.withColumnsRenamed({"est_lang": "other_lang", "est_source": "other_source"})
    same = F.col("est_lang").eqNullSafe(F.col("other_lang")) & F.col("est_source").eqNullSafe(F.col("other_source"))
    return left.join(right, same).drop("other_lang", "other_source")


def _with_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rows with the estimates of their group; rows of a group without estimates get nulls."""
    return rows.join(
        estimates, rows["lang"].eqNullSafe(estimates["est_lang"]) & rows["source"].eqNullSafe(estimates["est_source"]), "left"
    )


def _distance(vector: str = "x") -> Column:
    """Squared Mahalanobis distance: the squared length of the vector once `whiten` has made it spherical."""

    def squared(x: Column) -> Column:
        rows = [
            _total([F.col("whiten")[i * (i + 1) // 2 + j] * (x[j] - F.col("centre")[j]) for j in range(i + 1)])
            for i in range(len(FEATURES))
        ]
        return _total([F.pow(r, F.lit(2.0)) for r in rows]) / F.col("scale")

    return F.transform(F.array(vector), squared)[0]  # binds the vector to a name, so it is computed once


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _refine(slim: DataFrame, now: DataFrame) -> DataFrame:
    """Estimates anew from the share CORE of each group that is nearest to its centre."""
    p = range(len(FEATURES))
    placed = stage(_with_estimates(slim, now).select("est_lang", "est_source", "x", _distance().alias("d")), "distances")
    limits = stage(placed.groupBy("est_lang", "est_source").agg(F.percentile_approx("d", CORE).alias("limit")), "limits")
    core = _same_group(placed, limits).where("d <= limit").select("est_lang", "est_source", "x")
    pairs = [(i, j) for i in p for j in range(i + 1)]
    sums = [F.count("*").cast("double").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in p]).alias("s"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("ss")]
    groups = core.groupBy("est_lang", "est_source").agg(*sums)
    whole = core.agg(*[c.alias(a) for c, a in zip(sums, ("all_n", "all_s", "all_ss"), strict=True)])
    share = F.col("n") + PRIOR_DOCS
    centre = [(F.col("s")[i] + PRIOR_DOCS * F.col("all_s")[i] / F.col("all_n")) / share for i in p]
    spread = [
        (F.col("ss")[k] + PRIOR_DOCS * F.col("all_ss")[k] / F.col("all_n")) / share
        - F.col("centre")[i] * F.col("centre")[j] + (FLOOR**2 if i == j else 0.0)
        for k, (i, j) in enumerate(pairs)
    ]
    estimated = groups.crossJoin(F.broadcast(whole)).withColumn("centre", F.array(*centre)).withColumn("spread", F.array(*spread))
    # The Cholesky factor, one entry per column, each from those before it.
    for k, (i, j) in enumerate(pairs):
        inner = _total([F.col(f"l{i}_{m}") * F.col(f"l{j}_{m}") for m in range(j)])
        left = F.col("spread")[k] - inner
        entry = F.sqrt(F.greatest(left, F.lit(FLOOR**2 / 100))) if i == j else left / F.col(f"l{j}_{j}")
        estimated = estimated.withColumn(f"l{i}_{j}", entry)
    for j, i in [(j, i) for j in p for i in range(j, len(FEATURES))]:  # its inverse, column by column
        inner = _total([F.col(f"l{i}_{m}") * F.col(f"w{m}_{j}") for m in range(j, i)])
        estimated = estimated.withColumn(f"w{i}_{j}", ((1.0 if i == j else 0.0) - inner) / F.col(f"l{i}_{i}"))
    return estimated.select(
        "est_lang", "est_source", "centre", F.array(*[f"w{i}_{j}" for i, j in pairs]).alias("whiten"), F.lit(1.0).alias("scale")
    )
