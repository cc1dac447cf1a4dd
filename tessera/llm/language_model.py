"""How probable a text is under a model of the corpus: prediction by partial matching over bytes.

The model is a trie of byte contexts with the symbols that followed each.  A byte is
predicted from the last ORDER bytes.  If it never followed them, the model escapes to a
context one byte shorter, leaves out the symbols just ruled out, and tries again.  The
chance to escape is q / (n + q) for a context seen n times with q different successors.

Counts cover the whole training part of the corpus and every one of them is used.  What
a byte costs depends on it and the ORDER bytes before it alone, so Spark works out the
cost of each such gram once.  The tasks that do this hold the trie's branches for a few contexts
at a time, beside its short contexts, whose number the alphabet bounds.  Texts look up
the most frequent grams in a table that every worker holds, and all others by a join.
A word-frequency baseline comes with it and is looked up in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import text_bytes
from tessera.session import ship_package, stage

ORDER = 4
# Grams whose costs every worker holds.
ENTRIES = 1 << 21
FREQUENT_WORDS = 1 << 20
# Never part of UTF-8: stands before and after every text.
EDGE = b"\xff"
_MASKS = [np.uint64((1 << 8 * (order + 1)) - 1) for order in range(ORDER + 1)]
_SLICE = 1 << 20
# Grams whose costs are worked out at once.
_BRANCHES = 1 << 18
_WORD, _GRAM = 0, 1


def byte_grams(text: bytes) -> Iterator[np.ndarray]:
    """For each byte of a text and its end: the ORDER bytes before and itself, as one number."""
    stream = np.frombuffer(EDGE * ORDER + text + EDGE, np.uint8)
    for at in range(0, len(stream) - ORDER, _SLICE):
        part = stream[at : at + _SLICE + ORDER].astype(np.uint64)
        grams = part[ORDER:].copy()
        for back in range(1, ORDER + 1):
            grams |= part[ORDER - back : len(part) - back] << np.uint64(8 * back)
        yield grams


def word_keys(words: Collection[bytes]) -> np.ndarray:
    """Signed 64-bit hashes that stand for words."""
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) ^ np.uint64(1 << 63)).view(np.int64)


class Lookup:
    """Numbers by distinct 64-bit keys, found in a step or two however many there are.

    Keys are kept in the order of their hashes, with the place where each range of hashes starts.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = _spread(keys)
        order = np.argsort(hashes)
        bits = len(keys).bit_length() + 1  # a quarter to a half as many keys as ranges
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes[order], np.uint64((1 << 64) - 1))  # no search goes past the last one
        self.values = np.append(values[order], 0.0)
        self.starts = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 without one, and whether it has one."""
        hashes = _spread(keys)
        at = self.starts[hashes >> self.shift]
        found = self.hashes[at]
        behind = np.flatnonzero(found < hashes)
        while len(behind):
            at[behind] += 1
            found[behind] = self.hashes[at[behind]]
            behind = behind[found[behind] < hashes[behind]]
        hit = (found == hashes) & (at < len(self.hashes) - 1)
        return np.where(hit, self.values[at], 0.0), hit


def _spread(keys: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes, different for different keys."""
    hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


@dataclass
class Contexts:
    """The trie's entries of one order, and what each context costs (base-10 logarithms)."""

    grams: np.ndarray  # context and symbol, sorted
    counts: np.ndarray
    contexts: np.ndarray = field(init=False)  # sorted
    total: np.ndarray = field(init=False)  # log of n + q
    escape: np.ndarray = field(init=False)
    next_total: np.ndarray = field(init=False)  # the same for the next shorter context, without this one's symbols
    next_escape: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.contexts, self.first, self.kinds = np.unique(self.grams >> np.uint64(8), return_index=True, return_counts=True)
        self.seen = np.add.reduceat(self.counts, self.first) if len(self.first) else np.zeros(0)

    def link(self, shorter: Contexts | None, mask: np.uint64) -> None:
        """Work out all costs, given the next shorter contexts."""
        self.total, self.escape = _costs(self.seen, self.kinds)
        self.next_total = self.next_escape = np.zeros(0)
        if shorter and len(self.first):
            ruled_out = np.add.reduceat(shorter.counts[np.searchsorted(shorter.grams, self.grams & mask)], self.first)
            parent = np.searchsorted(shorter.contexts, self.contexts & (mask >> np.uint64(8)))
            self.next_total, self.next_escape = _costs(shorter.seen[parent] - ruled_out, shorter.kinds[parent] - self.kinds)


def _costs(seen: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logs of n + q and of the escape chance; a context with nothing left costs nothing to leave."""
    total = np.log10(np.maximum(seen + kinds, 1))
    return total, np.where(kinds > 0, np.log10(np.maximum(kinds, 1)) - total, 0.0)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def link_orders(grams_by_order: list[tuple[np.ndarray, np.ndarray]], shorter: list[Contexts] | None = None) -> list[Contexts]:
    """Contexts of rising order with their costs, on top of shorter ones that have theirs."""
    orders = list(shorter or [])
    for grams, counts in grams_by_order:
        contexts = Contexts(grams, counts)
        contexts.link(orders[-1] if orders else None, _MASKS[max(0, len(orders) - 1)])
        orders.append(contexts)
    return orders


class ByteModel:
    """The trie, or the branches of some contexts, ready to score bytes."""

    def __init__(self, grams_by_order: list[tuple[np.ndarray, np.ndarray]], shorter: list[Contexts] | None = None) -> None:
        self.orders = link_orders(grams_by_order, shorter)
        top = self.orders[ORDER]
        self.direct = np.log10(top.counts) - np.repeat(top.total, top.kinds)
        self.unseen = -np.log10(max(1, 256 - len(self.orders[0].grams)))

    def log10(self, text: bytes) -> float:
        """The base-10 logarithm of the probability of a text and its end."""
        return float(sum(self.bytes_log10(grams).sum() for grams in byte_grams(text)))

    def bytes_log10(self, grams: np.ndarray) -> np.ndarray:
        """The logarithm for each byte of a text."""
        at, hit = _find(self.orders[ORDER].grams, grams)
        scores = np.where(hit, self.direct[at] if len(self.direct) else 0.0, 0.0)
        left = np.flatnonzero(~hit)
        total = escape = np.full(len(left), np.nan)  # costs with symbols ruled out; unknown: none are yet
        for order in range(ORDER, -1, -1):
            if not len(left):
                return scores
            now, wanted = self.orders[order], grams[left] & _MASKS[order]
            context, known = _find(now.contexts, wanted >> np.uint64(8))
            if len(now.contexts):
                fresh = np.isnan(total)
                total = np.where(fresh, now.total[context], total)
                escape = np.where(fresh, now.escape[context], escape)
            at, hit = _find(now.grams, wanted)
            if hit.any():
                scores[left[hit]] += np.log10(now.counts[at[hit]]) - total[hit]
            scores[left[~hit & known]] += escape[~hit & known]
            if order and len(now.contexts):
                total, escape = np.where(known, now.next_total[context], np.nan), np.where(known, now.next_escape[context], np.nan)
            else:
                total = escape = np.full(len(left), np.nan)
            left, total, escape = left[~hit], total[~hit], escape[~hit]
        scores[left] += self.unseen
        return scores


def held_out(doc_id: Column) -> Column:
    """One document in ten, by the checksum of its id; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of the documents and score all of them.

    Returns one row per row of `docs`: doc_id, held_out, n_tokens (words and one end),
    n_known (those seen in training), train_tokens, base_score (smoothed word
    frequencies) and score (the byte model), both base-10 logarithms of the probability
    of the text with A-Z as a-z.  Null texts count as empty.  Without any
    training text all bytes are equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    layout = "kind int, key bigint, n bigint"
    trained_on = rows.where("not held_out").select("text").mapInArrow(_count_batches, layout).withColumn("uses", F.col("n"))
    others = rows.where("held_out").select("text").mapInArrow(_count_batches, layout).where(F.col("kind") == _GRAM)
    counts = stage(
        trained_on.unionByName(others.select("kind", "key", F.lit(0).cast("long").alias("n"), F.col("n").alias("uses")))
        .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")),
        "corpus-counts",
    )
    words, grams = counts.where(F.col("kind") == _WORD), counts.where(F.col("kind") == _GRAM)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    ends = grams.where(F.col("key").bitwiseAND(255) == 255).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    trained, kinds = size["n"] + ends, size["kinds"] + (ends > 0)
    frequent = words.where(F.col("n") * FREQUENT_WORDS >= trained).select("key", "n").toArrow()
    costs = stage(_gram_costs(grams), "gram-costs")
    common = _most_used(costs)
    held = costs.where(common).select("key", "cost").toArrow()
    model = spark.sparkContext.broadcast((
        Lookup(held["key"].to_numpy(), held["cost"].to_numpy()),
        Lookup(frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.1)),
        float(ends),
    ))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stage(
        rows.mapInArrow(
            partial(_score_batches, model),
            f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, known double, score double, rare array<struct<kind int, key bigint, n bigint>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored-texts",
    )
    others = words.select("kind", "key", F.log10(F.col("n") + 0.1).alias("cost")).unionByName(costs.where(~common).select(F.lit(_GRAM).alias("kind"), "key", "cost"))
    is_word, share = F.col("kind") == _WORD, F.col("times") * F.col("cost")
    rare = (
        scored.select("row", F.explode("rare").alias("w")).select("row", "w.kind", "w.key", F.col("w.n").alias("times"))
        .join(others, ["kind", "key"])
        .groupBy(F.col("row").alias("rare_row"))
        .agg(F.sum(F.when(is_word, F.col("times"))).alias("rare_known"), F.sum(F.when(is_word, share)).alias("rare_sum"),
             F.sum(F.when(~is_word, share)).alias("rare_score"))
    )
    known = F.col("n_known") + F.coalesce("rare_known", F.lit(0))
    sums = F.col("known") + F.coalesce("rare_sum", F.lit(0.0)) + (F.col("n_tokens") - known) * F.log10(F.lit(0.1))
    scale = F.log10(F.lit(float(trained)) + 0.1 * (kinds + 1))
    return scored.join(rare, F.col("row") == F.col("rare_row"), "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(trained).cast("long").alias("train_tokens"),
        (sums - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def _gram_costs(grams: DataFrame) -> DataFrame:
    """What the last byte of every gram costs under the whole trie: key, uses, cost."""
    low = ORDER - 2
    short = grams.where("n > 0").groupBy(F.col("key").bitwiseAND(int(_MASKS[low])).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = short["gram"].to_numpy().astype(np.uint64), short["n"].to_numpy()
    shorter = grams.sparkSession.sparkContext.broadcast(link_orders([_summed(keys, n, order) for order in range(low + 1)]))
    branch = F.shiftright("key", 8).bitwiseAND(int(_MASKS[low]))  # all but the first byte of the context
    dealt = grams.select(branch.alias("branch"), "key", "n", "uses").repartition("branch").sortWithinPartitions("branch")
    return dealt.mapInArrow(partial(_cost_batches, shorter), "key bigint, uses bigint, cost double")


def _summed(keys: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of an order, from those of a higher one."""
    grams, where = np.unique(keys & _MASKS[order], return_inverse=True)
    return grams, np.bincount(where, counts, len(grams)).astype(float)


def _cost_batches(shorter, source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs of grams that arrive sorted by branch; a branch has at most 65,536 of them."""
    held = np.zeros((4, 0), np.int64)
    for batch in source:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if held.shape[1] >= _BRANCHES:
            whole = np.searchsorted(held[0], held[0, -1])  # the last branch may go on
            yield _costed(shorter.value, held[:, :whole])
            held = held[:, whole:]
    yield _costed(shorter.value, held)


def _costed(shorter: list[Contexts], held: np.ndarray) -> pa.RecordBatch:
    _, keys, n, uses = held
    grams, learned = keys.astype(np.uint64), n > 0
    model = ByteModel([_summed(grams[learned], n[learned], order) for order in (ORDER - 1, ORDER)], shorter)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses), pa.array(model.bytes_log10(grams))], ["key", "uses", "cost"])


def _most_used(costs: DataFrame) -> Column:
    """Whether a gram is among the most used ones, of which there are at most ENTRIES."""
    level = F.floor(4 * F.log2("uses"))
    cut, held = 1 << 20, 0
    for found, n in costs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += n
        if held > ENTRIES:
            break
        cut = found
    return level >= cut


def _count_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and byte grams of a task's texts with their counts, merged as far as memory allows."""
    words: Counter[bytes] = Counter()
    keys, counts, new, held = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for batch in source:
        for text in text_bytes(batch.column(0)):
            text = text.lower()
            words.update(text.split())
            for grams in byte_grams(text):
                new.append(grams)
                held += len(grams)
                if held >= 4 * _SLICE:
                    keys, counts, new, held = *_merge(keys, counts, new), [], 0
        if len(words) > 500_000:
            yield from _word_counts(words)
            words.clear()
        if len(keys) > 4_000_000:
            yield _counted(_GRAM, keys.astype(np.int64), counts)
            keys, counts = keys[:0], counts[:0]
    yield from _word_counts(words)
    keys, counts = _merge(keys, counts, new)
    yield _counted(_GRAM, keys.astype(np.int64), counts)


def _merge(keys: np.ndarray, counts: np.ndarray, new: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not new:
        return keys, counts
    more, times = np.unique(np.concatenate(new), return_counts=True)
    both, where = np.unique(np.concatenate([keys, more]), return_inverse=True)
    return both, np.bincount(where, np.concatenate([counts, times]), len(both)).astype(np.int64)


def _word_counts(words: Counter[bytes]) -> Iterator[pa.RecordBatch]:
    yield _counted(_WORD, word_keys(words), np.fromiter(words.values(), np.int64, len(words)))


def _counted(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"]
    )


def _score_batches(shared, source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, frequent, ends = shared.value
    names = ["n_tokens", "n_known", "known", "score"]
    rare_type = pa.list_(pa.struct([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())]))
    for whole in source:
        for at in range(0, len(whole), 512):
            batch = whole.slice(at, 512)
            figures, rare, rare_ends = [], [], [0]
            for text in text_bytes(batch.column(2)):
                text = text.lower()
                words = Counter(text.split())
                keys, n = word_keys(words), np.fromiter(words.values(), np.int64, len(words))
                logs, hit = frequent.find(keys)
                known = float(n @ logs) + (np.log10(ends + 0.1) if ends else 0.0)
                score, unusual = 0.0, [(_WORD, keys[~hit], n[~hit])]
                for part in byte_grams(text):
                    costs, held = grams.find(part)
                    score += float(costs.sum())
                    if not held.all():
                        unusual.append((_GRAM, *np.unique(part[~held].astype(np.int64), return_counts=True)))
                figures.append((int(n.sum()) + 1, int(n[hit].sum()) + (ends > 0), known, score))
                rare += unusual
                rare_ends.append(rare_ends[-1] + sum(len(x[1]) for x in unusual))
            kinds = np.repeat(np.array([x[0] for x in rare], np.int32), [len(x[1]) for x in rare])
            entries = pa.StructArray.from_arrays(
                [pa.array(kinds), *(pa.array(np.concatenate([x[i] for x in rare])) for i in (1, 2))], ["kind", "key", "n"]
            )
            rare = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), entries).cast(rare_type)
            columns = [pa.array(c, t) for c, t in zip(zip(*figures, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns, rare], ["doc_id", "held_out", *names, "rare"]
            )
