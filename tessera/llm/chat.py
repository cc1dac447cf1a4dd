"""Conversations as training text, with the spans that count for the loss.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Roles and texts may hold anything: a
``<|`` inside them gets a backslash in between, and one that has backslashes already
gets one more, so the original can be read back exactly and no content passes for a
control string.

The text is assembled by column: lengths give offsets, and constants, roles and texts of
many conversations are copied into one buffer at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
LEARNED_ROLE = "assistant"
_CONVERSATIONS_AT_ONCE = 512
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    `turns` has conv_id, turn, role and text.  Returns conv_id, formatted, and loss: the
    byte spans of the assistant's texts in `formatted`.  Rows go by turn (nulls first),
    then role and text; repeated rows stay.  Null roles and texts count as empty, and
    rows with a null conv_id form one conversation.
    """
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return grouped.select("conv_id", "turns.role", "turns.text").mapInArrow(
        _format_batches, f"conv_id {kind}, formatted string, loss array<struct<start bigint, stop bigint>>"
    )


def _format_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        for at in range(0, len(batch), _CONVERSATIONS_AT_ONCE):
            part = batch.slice(at, _CONVERSATIONS_AT_ONCE)
            formatted, loss = assemble(part.column(1), part.column(2))
            yield pa.RecordBatch.from_arrays([part.column(0), formatted, loss], ["conv_id", "formatted", "loss"])


def assemble(roles: pa.ListArray, texts: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and their loss spans, from one list of roles and texts each."""
    counts = roles.value_lengths().to_numpy()
    role, text = roles.flatten(), texts.flatten()
    learned = pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    columns = [_escaped_bytes(role), _escaped_bytes(text)]
    (role_data, role_at), (text_data, text_at) = columns
    role_len, text_len = np.diff(role_at), np.diff(text_at)
    sizes = len(TURN) + role_len + len(TEXT) + text_len + len(END)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(starts[-1], np.uint8)
    role_to = starts[:-1] + len(TURN)
    text_to = role_to + role_len + len(TEXT)
    for mark, to in ((TURN, starts[:-1]), (TEXT, role_to + role_len), (END, text_to + text_len)):
        out[to[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for data, at, length, to in ((role_data, role_at, role_len, role_to), (text_data, text_at, text_len, text_to)):
        out[np.arange(len(data)) + np.repeat(to - at[:-1], length)] = data
    first = np.concatenate(([0], np.cumsum(counts)))
    offsets = starts[first]
    formatted = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out))
    base = np.repeat(offsets[:-1], counts)
    spans = pa.StructArray.from_arrays(
        [pa.array((text_to - base)[learned]), pa.array((text_to + text_len - base)[learned])], ["start", "stop"]
    )
    ends = np.concatenate(([0], np.cumsum(learned)))[first]
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans).cast(_LOSS)


def _escaped_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, one after the other, and where each begins; control strings escaped."""
    safe = pc.replace_substring_regex(values, pattern=r"<(\\*)\|", replacement=r"<\\\1|").cast(pa.large_string())
    _, offsets, data = safe.buffers()
    at = np.frombuffer(offsets, np.int64)[safe.offset : safe.offset + len(safe) + 1]
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return held, at - at[0]


def unescape(text: str) -> str:
    """The original of an escaped role or text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its text and loss spans.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (characters and digest of all learned text) and
    formatted_chars.
    """
    ship_package(formatted.sparkSession)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        _digest_batches,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _digest_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in source:
        rows = []
        for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            turns, data = parse(text), text.encode()
            learned = "".join(unescape(data[s["start"] : s["stop"]].decode()) for s in loss)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), _sha256(said), len(learned), _sha256(learned), len(text)))
        columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string()) * 2 + (pa.int64(),)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *names])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
