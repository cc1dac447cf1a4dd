"""Near-duplicate groups by SimHash fingerprints, searched by a general pigeonhole rule.

A fingerprint condenses a text's word shingles into 64 bits; near copies differ in
few bits.  To find all pairs within a distance without comparing all pairs, the
bits are divided into parts and each part gets its own threshold.  If the
thresholds sum to `distance - parts + 1`, every pair within the distance stays
within the threshold of at least one part (a threshold of -1 leaves a part out).
Bits that tend to agree share a part, and dynamic programming picks the thresholds
that promise the fewest probes and candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.llm.shared import text_bytes
from tessera.session import ship_package, stage

BITS = 64
SEED = 42
# Members of a candidate group up to which comparing all its pairs costs less than
# listing every member's neighbouring fingerprints.
PAIRWISE_MEMBERS = 128
_BLOCK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a UTF-8 text over runs of `width` words; A-Z count as a-z.

    A text with fewer words is one run, and a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends))[: len(words) - width + 1]
    stops = ends[width - 1 :] - 1
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), stops[at : at + _BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        set_bits += _bits(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Every document's fingerprint, as (doc_id, text_key, fingerprint); null texts count as empty.

    text_key is a 64-bit hash of the text.  With doc_id it tells rows apart even if ids repeat.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        partial(_fingerprint_batches, width), f"doc_id {kind}, text_key bigint, fingerprint bigint"
    )


def _fingerprint_batches(width: int, source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        values = np.array([fingerprint(t, width) for t in text_bytes(batch.column(2))], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(values.view(np.int64))], ["doc_id", "text_key", "fingerprint"]
        )


def near_duplicate_groups(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns one row per row of `docs`: doc_id, fingerprint, component_id, text_key and
    root.  Documents whose fingerprints differ in `distance` bits or fewer are linked.
    component_id is the smallest doc_id that links reach, and root the smallest
    fingerprint.  Null and empty texts have fingerprint zero and are linked like any
    other.  Rows with a null doc_id join groups but name none, so a group of such
    rows alone has a null component_id.
    """
    marked = stage(fingerprints(docs, width), "fingerprints")
    classes = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    groups = connected_components(links(classes.select("fingerprint"), distance))
    named = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.drop("first_id").join(least, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_key", "root"
    )


def keep_one_per_group(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group, with all columns of `docs`.

    The row with the smallest doc_id stays (null ids last, then by text hash).  Rows
    that repeat both id and text count as copies of each other.
    """
    grouped = stage(near_duplicate_groups(docs, width, distance), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "text_key")
    first = grouped.groupBy("root").agg(F.min(order).alias("k"))
    rows = grouped.groupBy("root", "doc_id", "text_key").count()
    fates = rows.join(first, "root").select(
        F.col("doc_id").alias("fate_id"), F.col("text_key").alias("fate_key"), "count",
        (F.col("k.text_key").eqNullSafe(F.col("text_key")) & F.col("k.doc_id").eqNullSafe(F.col("doc_id"))).alias("stays"),
    )
    special = stage(fates.where("not stays or count > 1"), "copies")
    same = docs["doc_id"].eqNullSafe(special["fate_id"]) & (F.xxhash64(docs["text"]) == special["fate_key"])
    single = docs.join(special, same, "left_anti")
    repeated = docs.join(special.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges (u, v) that connect all distinct fingerprints within `distance` bits of each other.

    Each edge joins two fingerprints within the distance.  Inside very large
    candidate groups only enough edges for the same connected components are
    returned, so their number stays in proportion to the members.
    """
    probes = distinct.select("fingerprint", F.explode(_probe_table(plan_probes(distinct, distance))).alias("p")).select(
        F.col("p.part").alias("part"),
        F.col("fingerprint").bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.mask")).alias("key"),
        F.struct("fingerprint", (F.col("p.flip") == 0).alias("exact")).alias("member"),
    )
    sizes = probes.groupBy("part", "key").count()
    large = stage(sizes.where(F.col("count") > PAIRWISE_MEMBERS).select("part", "key"), "large-groups")
    groups = probes.join(large, ["part", "key"], "left_anti").groupBy("part", "key").agg(F.collect_list("member").alias("g"))
    pairs = groups.where(F.size("g") > 1).select(F.explode(F.expr(
        f"""flatten(transform(filter(g, a -> a.exact), a -> transform(
                filter(g, b -> (a.fingerprint < b.fingerprint or not b.exact)
                               and bit_count(a.fingerprint ^ b.fingerprint) between 1 and {int(distance)}),
                b -> struct(a.fingerprint as u, b.fingerprint as v))))"""
    )).alias("e")).select("e.u", "e.v")
    crowded = probes.join(large, ["part", "key"], "left_semi").select("member.fingerprint").distinct()
    return pairs.union(_meeting_points(crowded, distance))


def _meeting_points(members: DataFrame, distance: int) -> DataFrame:
    """Edges that connect all members within `distance` bits, without comparing pairs.

    Two values within 2r bits meet at some value within r bits of both.  So every
    member is listed at all values near it, and those that meet are tied to one of
    them.  For an odd distance one of the two goes a bit further (`far`).
    """
    near = distance // 2
    flips = [(m, False) for m in _flips(range(BITS), near)]
    if distance % 2:
        flips += [(_mask(c), True) for c in combinations(range(BITS), near + 1)]
    table = F.array(*[F.struct(F.lit(_signed(m)).alias("flip"), F.lit(far).alias("far")) for m, far in flips])
    spots = members.select("fingerprint", F.explode(table).alias("s")).select(
        F.col("fingerprint").bitwiseXOR(F.col("s.flip")).alias("spot"), "fingerprint", F.col("s.far").alias("far")
    )
    centres = spots.where("not far").groupBy("spot").agg(F.min("fingerprint").alias("centre"), F.count("*").alias("n"))
    if distance % 2 == 0:
        centres = centres.where("n > 1")
    return spots.join(centres, "spot").where("fingerprint <> centre").select(
        F.col("fingerprint").alias("u"), F.col("centre").alias("v")
    )


def plan_probes(distinct: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts of the 64 bits and their thresholds, from counts over all fingerprints."""
    n, ones = _bit_counts(distinct)
    if n < 2:
        return [(list(range(BITS)), distance)]
    share = np.diag(ones) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs((ones / n - np.outer(share, share)) / np.outer(spread, spread))
    plans = []
    for parts in range(1, distance + 3):
        groups = _group_bits(alike, parts)
        costs = [_costs(n, share[g], distance) for g in groups]
        plans.append(_allocate(groups, costs, distance - parts + 1, distance))
    return min(plans)[1]


def _bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits i and j both set."""
    ship_package(distinct.sparkSession)
    partial_counts = distinct.select("fingerprint").mapInArrow(_count_bits, "at int, n bigint")
    found = partial_counts.groupBy("at").agg(F.sum("n")).collect()  # 4,097 rows at most
    counts = np.zeros(BITS * BITS + 1, np.int64)
    for at, n in found:
        counts[at] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def _count_bits(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BITS * BITS + 1, np.int64)
    for batch in source:
        bits = _bits(batch.column(0).to_numpy().view(np.uint64)).astype(np.float32)
        total[:-1] += (bits.T @ bits).astype(np.int64).ravel()
        total[-1] += len(bits)
    if total[-1]:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "n"])


def _group_bits(alike: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into parts of near-equal size, keeping correlated bits together."""
    left, groups = set(range(BITS)), []
    for k in range(parts, 0, -1):
        group: list[int] = []
        for _ in range(math.ceil(len(left) / k)):
            pull = {b: alike[b, group or sorted(left)].sum() for b in sorted(left)}
            group.append(max(pull, key=pull.get))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _costs(n: int, share: np.ndarray, distance: int) -> list[float]:
    """Expected probes and candidate pairs of one part for thresholds -1, 0, ... `distance`."""
    agree = share**2 + (1 - share) ** 2
    chance = np.zeros(distance + 1)
    chance[0] = 1.0
    for a in agree:  # the distribution of differing bits, one bit at a time
        chance[1:] = chance[1:] * a + chance[:-1] * (1 - a)
        chance[0] *= a
    within = np.cumsum(chance)
    probes = np.cumsum([math.comb(len(share), k) for k in range(distance + 1)])
    return [0.0, *(n * probes + n * (n - 1) / 2 * within)]


def _allocate(groups: list[list[int]], costs: list[list[float]], total: int, distance: int) -> tuple[float, list]:
    """Thresholds that sum to `total` at the least cost, by dynamic programming over the parts."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                offer = (spent + cost[threshold + 1], [*chosen, threshold])
                grown[used + threshold] = min(grown.get(used + threshold, offer), offer)
        best = grown
    spent, chosen = best[total]
    return spent, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]


def _probe_table(plan: list[tuple[list[int], int]]):
    """An array of (part, mask, flip): what to look up for each fingerprint."""
    return F.array(*[
        F.struct(F.lit(k).alias("part"), F.lit(_signed(_mask(bits))).alias("mask"), F.lit(_signed(flip)).alias("flip"))
        for k, (bits, threshold) in enumerate(plan)
        for flip in _flips(bits, threshold)
    ])


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _flips(bits, most: int) -> list[int]:
    """Masks of every choice of up to `most` of the bits, none included."""
    return [_mask(c) for k in range(most + 1) for c in combinations(bits, k)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
