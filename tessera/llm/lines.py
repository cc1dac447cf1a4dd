"""Remove lines that earlier documents hold already, in a way that can be undone.

An index remembers which document holds which line.  It has two parts:

* exact references: one row per document and distinct line, only ever appended;
* cuckoo filters: one small set per shard of the lines' hashes.  A line that comes to its
  shard while the filter holds it already is perhaps repeated.  Only such lines, a small part
  of all, are then counted exactly.

Documents can be taken out again.  A line leaves its filter once its count of references falls
to zero, and lines whose first holder is gone belong to the next.  As the collection grows, the
number of shards doubles and the filters are filled anew from the references.

Layout under the index's folder: references, removed, suspects and filters, each with one
folder per change, and changes, which lists the finished ones.  A change that stopped
halfway is not listed and therefore never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tessera.llm.cuckoo import BUCKET_BITS, BUCKETS, CAPACITY, MIX, CuckooFilter
from tessera.llm.shared import text_bytes
from tessera.session import path_exists, ship_package, stage

# Shorter lines (in characters, once trimmed) repeat by chance and always stay.
MIN_CHARS = 10
_SPACE = b" \t\n\x0b\x0c\r"
_FILTER_ROWS = "shard bigint, entry bigint, repeated boolean, filter binary"
_CHANGES = "number int, kind string, folder string, shards bigint, n_references bigint"


def line_digests(text: bytes) -> list[bytes]:
    """A 128-bit hash of every line, empty for lines that always stay.

    White space at both ends and the case of A-Z do not matter.
    """
    found = []
    for line in text.split(b"\n"):
        line = line.strip(_SPACE).lower()
        long = len(line) >= 4 * MIN_CHARS or len(line.decode("utf-8", "replace")) >= MIN_CHARS
        found.append(xxh3_128_digest(line) if long else b"")
    return found


def _reference_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        sizes, digests = [], []
        for text in text_bytes(batch.column(1)):
            own = set(line_digests(text)) - {b""}
            sizes.append(len(own))
            digests.extend(own)
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        holders = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        yield pa.RecordBatch.from_arrays([holders, pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["doc_id", "h", "g"])


def references(docs: DataFrame) -> DataFrame:
    """One row per document and distinct line that can repeat: doc_id and the halves h and g of its hash."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_reference_batches, f"doc_id {kind}, h bigint, g bigint")


def entry(shards: int) -> Column:
    """What the filters keep of a hash `h`: fingerprint (16 bits), shard (32) and lesser bucket (16)."""
    bucket = F.col("h").bitwiseAND(F.lit(BUCKETS - 1))
    top = F.greatest(F.shiftrightunsigned("h", 48), F.lit(1))
    other = bucket.bitwiseXOR((top * MIX).bitwiseAND(F.lit(BUCKETS - 1)))
    shard = F.shiftrightunsigned("h", BUCKET_BITS).bitwiseAND(F.lit(shards - 1))
    return F.shiftleft(top, 48).bitwiseOR(F.shiftleft(shard, BUCKET_BITS)).bitwiseOR(F.least(bucket, other))


def shard_of(column: str) -> Column:
    return F.shiftrightunsigned(column, BUCKET_BITS).bitwiseAND(F.lit((1 << 32) - 1))


def _halves(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lesser bucket and fingerprint of every entry."""
    return entries & BUCKETS - 1, entries >> 48 & 0xFFFF


def _combine_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct entries of every batch, and whether they came more than once: a hot line shrinks before the shuffle."""
    for batch in source:
        entries, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(counts > 1)], ["entry", "repeated"])


def _filter_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass each shard's entries through its filter; return those met before, then the filter.

    Rows come sorted by shard, the saved filter first.
    """
    names = ["shard", "entry", "repeated", "filter"]
    shard, members = None, CuckooFilter()

    def saved() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.bool_()), pa.array([members.to_bytes()], pa.binary())], names
        )

    for batch in source:
        shards = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(shards)], strict=True):
            if shards[start] != shard:
                if shard is not None:
                    yield saved()
                shard, members = int(shards[start]), CuckooFilter()
            part = batch.slice(start, stop - start)
            for old in part.column(3).drop_null().to_pylist():
                members = CuckooFilter(old)
            part = part.filter(part.column(1).is_valid())
            entries, first, counts = np.unique(part.column(1).to_numpy(), return_index=True, return_counts=True)
            known = members.holds(*_halves(entries))
            members.add(*_halves(entries[~known]))
            met = np.zeros(len(part), bool)
            met[first] = known | (counts > 1)
            suspects = pc.or_(part.column(2), pa.array(met))
            yield part.filter(suspects)
    if shard is not None:
        yield saved()


def _forget_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters (shard, entries to forget, filter) without these entries."""
    for batch in source:
        filters = []
        for entries, old in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            members = CuckooFilter(old)
            if entries.is_valid:
                members.remove(*_halves(entries.values.to_numpy()))
            filters.append(members.to_bytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(filters, pa.binary())], ["shard", "filter"])


class LineIndex:
    """Which documents hold which lines, in a folder that all executors can reach.

    One writer at a time.  A doc_id stands for one document: rows that share it count as one,
    and rows without it hold nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- reading --------------------------------------------------------------------------------

    def _changes(self) -> list:
        path = f"{self.root}/changes"
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema(_CHANGES).parquet(path).orderBy("number").collect()  # one row per change

    def _table(self, name: str, changes: list) -> DataFrame | None:
        """One part of the index over some changes, with the number of the change."""
        parts = [
            self.spark.read.parquet(path).withColumn("number", F.lit(c.number))
            for c in changes
            if path_exists(self.spark, path := f"{self.root}/{name}/{c.folder}")
        ]
        whole = parts[0] if parts else None
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    def _live(self, changes: list) -> DataFrame | None:
        """References of the documents that were not removed since."""
        held, gone = self._table("references", changes), self._table("removed", changes)
        if held is None or gone is None:
            return held
        last = gone.groupBy(F.col("doc_id").alias("gone_id")).agg(F.max("number").alias("until"))
        return held.join(last, (F.col("doc_id") == F.col("gone_id")) & (F.col("number") < F.col("until")), "left_anti")

    def repeated_lines(self) -> DataFrame:
        """References of lines that two or more documents hold, as (doc_id, h, g, first_id, n_docs).

        first_id is the smallest doc_id of them.  Only lines that the filters suspect are counted.
        """
        changes = self._changes()
        live = self._live(changes)
        if live is None:
            return self.spark.createDataFrame([], "doc_id bigint, h bigint, g bigint, first_id bigint, n_docs bigint")
        suspects, shards = None, changes[-1].shards
        for c in changes:
            found = self._table("suspects", [c]) if c.shards == shards else None
            if found is not None:
                suspects = found if suspects is None else suspects.unionByName(found)
        known = suspects.select("entry").distinct()
        held = stage(live.join(known, entry(shards) == F.col("entry"), "left_semi").select("doc_id", "h", "g").distinct(), "suspect-lines")
        counts = held.groupBy("h", "g").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")).where("n_docs > 1")
        return held.join(stage(counts, "line-counts"), ["h", "g"])

    # ---- changing -------------------------------------------------------------------------------

    def _finish(self, changes: list, kind: str, folder: str, shards: int, n: int) -> None:
        row = [(len(changes), kind, folder, shards, n)]
        self.spark.createDataFrame(row, _CHANGES).coalesce(1).write.mode("append").parquet(f"{self.root}/changes")

    def _filters(self, changes: list) -> DataFrame:
        """The newest filters, one row per shard."""
        return self._table("filters", changes[-1:]).select("shard", "filter")

    def add(self, docs: DataFrame) -> None:
        """Remember the lines of more documents."""
        changes, folder = self._changes(), uuid.uuid4().hex
        path = f"{self.root}/references/{folder}"
        references(docs).write.parquet(path)
        fresh = self.spark.read.parquet(path)
        n = fresh.count() + (changes[-1].n_references if changes else 0)
        shards = 1 << max(0, (-(-n // CAPACITY) - 1).bit_length())
        if changes and shards <= changes[-1].shards:
            shards, arrivals, filters = changes[-1].shards, fresh, self._filters(changes)
        else:  # more shards than before: fill all filters anew from the references
            older = self._live(changes)
            arrivals = fresh.select("h") if older is None else fresh.select("h").unionByName(older.select("h"))
            filters = self.spark.range(shards).select(F.col("id").alias("shard"), F.lit(None).cast("binary").alias("filter"))
        combined = arrivals.select(entry(shards)).mapInArrow(_combine_batches, "entry bigint, repeated boolean")
        rows = combined.select(shard_of("entry").alias("shard"), "entry", "repeated", F.lit(None).cast("binary").alias("filter"))
        saved = filters.select("shard", F.lit(None).cast("bigint").alias("entry"), F.lit(None).cast("boolean").alias("repeated"), "filter")
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 1)
        dealt = rows.unionByName(saved).repartition(tasks, "shard").sortWithinPartitions("shard", F.col("entry").isNotNull())
        passed = stage(dealt.mapInArrow(_filter_batches, _FILTER_ROWS), "filtered-lines")
        passed.where("filter is null").select("entry").distinct().write.parquet(f"{self.root}/suspects/{folder}")
        passed.where("filter is not null").select("shard", "filter").write.parquet(f"{self.root}/filters/{folder}")
        self._finish(changes, "add", folder, shards, n)

    def remove(self, ids: DataFrame) -> None:
        """Forget documents, given as rows with a doc_id; unknown ones change nothing."""
        changes, folder = self._changes(), uuid.uuid4().hex
        live = self._live(changes)
        if live is None:
            return
        shards = changes[-1].shards
        gone = stage(ids.where("doc_id is not null").select("doc_id").distinct(), "removed-documents")
        left = live.join(gone, "doc_id", "left_anti").select(entry(shards).alias("entry"))
        freed = live.join(gone, "doc_id", "left_semi").select(entry(shards).alias("entry")).distinct().join(left, "entry", "left_anti")
        by_shard = freed.groupBy(shard_of("entry").alias("shard")).agg(F.collect_list("entry").alias("entries"))  # CAPACITY at most
        rows = self._filters(changes).join(by_shard, "shard", "left").select("shard", "entries", "filter")
        rows.mapInArrow(_forget_batches, "shard bigint, filter binary").write.parquet(f"{self.root}/filters/{folder}")
        gone.write.parquet(f"{self.root}/removed/{folder}")
        self._finish(changes, "remove", folder, shards, changes[-1].n_references)

    # ---- using ----------------------------------------------------------------------------------

    def clean(self, docs: DataFrame) -> DataFrame:
        """Documents of the index without the lines that a document with a smaller doc_id holds.

        Returns one row per row of `docs`: doc_id, text (the lines that stay), n_lines and
        n_dropped.  A null or empty text is one empty line, and rows without a doc_id keep all lines.
        """
        extra = self.repeated_lines().where("doc_id <> first_id")
        drops = stage(extra.groupBy("doc_id").agg(F.collect_list(F.struct("h", "g")).alias("drops")), "dropped-lines")
        kind = docs.schema["doc_id"].dataType.simpleString()
        ship_package(self.spark)
        return docs.select("doc_id", "text").join(drops, "doc_id", "left").mapInArrow(
            _clean_batches, f"doc_id {kind}, text string, n_lines bigint, n_dropped bigint"
        )


def _clean_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        texts, lines, dropped = [], [], []
        for text, drops in zip(text_bytes(batch.column(1)), batch.column(2), strict=True):
            n = text.count(b"\n") + 1
            lines.append(n)
            if drops.is_valid:
                halves = np.column_stack([drops.values.field(k).to_numpy() for k in (0, 1)])
                gone = {row.tobytes() for row in halves}
                kept = [line for line, d in zip(text.split(b"\n"), line_digests(text), strict=True) if d not in gone]
                text, n = b"\n".join(kept), n - len(kept)
            else:
                n = 0
            texts.append(text)
            dropped.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()).view(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )


def drop_repeated_lines(docs: DataFrame, root: str) -> DataFrame:
    """Index documents in a new folder and clean them, as :meth:`LineIndex.clean` returns them."""
    index = LineIndex(docs.sparkSession, root)
    index.add(docs)
    return index.clean(docs)
