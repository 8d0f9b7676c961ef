"""Conversations written as chat transcripts with a loss mask, assembled as flat byte buffers.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. Inside
roles and texts a backslash is put into every ``<|`` (after the ``<`` and any backslashes that
follow it), so no text can imitate a control string and the change can be undone. A role's line
feeds become ``<\\n>``-like escapes in the same way.

Turns of a batch are copied by numpy into one preallocated buffer: segment lengths give offsets,
offsets give the indices each byte goes to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterline.session import read_table

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(column: pa.Array) -> pa.Array:
    """Make control strings in texts harmless; a null text becomes empty."""
    return pc.replace_substring_regex(column.fill_null(""), r"<(\\*)\|", r"<\\\1|")


def escape_role(column: pa.Array) -> pa.Array:
    """As for texts; a line feed, which would end the role, is written ``<\\n|``."""
    marked = pc.replace_substring_regex(column.fill_null(""), r"<(\\*)([|n])", r"<\\\1\2")
    return pc.replace_substring(marked, "\n", "<n")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"<(\\*)([|n])", lambda m: f"<{m[1][1:]}{m[2]}" if m[1] else "\n", role)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the length of each value."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Write all turns into one buffer; returns it and the place of every segment, five a turn."""
    n = len(roles)
    fixed = [np.frombuffer(s.encode(), dtype=np.uint8) for s in (START, "\n", END + "\n")]
    role, role_lengths = _bytes_of(roles)
    text, text_lengths = _bytes_of(texts)
    lengths = np.empty((n, 5), dtype=np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = (len(s) for s in fixed)
    lengths[:, 1], lengths[:, 3] = role_lengths, text_lengths
    places = np.concatenate([[0], np.cumsum(lengths.ravel())])
    buffer = np.empty(places[-1], dtype=np.uint8)
    starts = places[:-1].reshape(n, 5)
    for segment, content in zip((0, 2, 4), fixed, strict=True):
        buffer[starts[:, segment, None] + np.arange(len(content))] = content
    for segment, content in ((1, role), (3, text)):
        own = lengths[:, segment]
        before = np.cumsum(own) - own
        buffer[np.arange(len(content)) + np.repeat(starts[:, segment] - before, own)] = content
    return buffer, places


def format_turns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Format the whole conversations of a batch, whose rows are in order of conversation and turn."""
    ids = batch["conv_id"]
    same = pc.equal(ids.slice(1), ids.slice(0, len(ids) - 1)) if len(ids) > 1 else pa.array([], pa.bool_())
    both_null = np.asarray(ids.is_null())[1:] & np.asarray(ids.is_null())[:-1]
    firsts = np.flatnonzero(np.r_[True, ~(same.fill_null(False).to_numpy(zero_copy_only=False) | both_null)])
    buffer, places = assemble(escape_role(batch["role"]), escape(batch["text"]))
    edges = np.append(places[firsts * 5], places[-1])
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(firsts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(buffer)]
    )
    characters = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    learnt = np.flatnonzero(pc.equal(batch["role"], "assistant").fill_null(False).to_numpy(zero_copy_only=False))
    conversation = np.searchsorted(firsts, learnt, side="right") - 1
    base = characters[edges[conversation]]
    spans = pa.StructArray.from_arrays(
        [pa.array(characters[places[learnt * 5 + 3]] - base), pa.array(characters[places[learnt * 5 + 4]] - base)],
        ["start", "end"],
    )
    offsets = pa.array(np.searchsorted(conversation, np.arange(len(firsts) + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(firsts)), formatted.cast(pa.string()), pa.ListArray.from_arrays(offsets, spans)],
        ["conv_id", "formatted", "loss_spans"],
    )


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no conversation is split, and format them."""
    waiting: list[pa.RecordBatch] = []

    def ready(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.concat_batches(parts)

    for batch in batches:
        if not len(batch):
            continue
        last = batch["conv_id"][-1].as_py()
        cut = len(batch)
        while cut and batch["conv_id"][cut - 1].as_py() == last:
            cut -= 1
        if cut:
            yield format_turns(ready([*waiting, batch.slice(0, cut)]))
            waiting = []
        elif waiting and waiting[-1]["conv_id"][-1].as_py() != last:
            yield format_turns(ready(waiting))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield format_turns(ready(waiting))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text and loss_spans.

    ``loss_spans`` are the (start, end) code points of assistant texts inside the formatted text.
    Turns are ordered by turn, then role and text, null first; repeated rows stay repeated. Null
    roles and texts count as empty; rows without a conv_id form one conversation.
    """
    columns = ["conv_id", "turn", "role", "text"]
    ordered = conversations.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.select("conv_id", "role", "text").mapInArrow(
        _whole_conversations, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


@F.arrow_udf(StringType())
def turn_text(formatted: pa.Array) -> pa.Array:
    """Role, line feed, text and line feed of every turn, read back from the formatted text."""
    return pa.array(["".join(f"{r}\n{t}\n" for r, t in read_turns(x)) for x in formatted.to_pylist()], pa.string())


@F.arrow_udf(StringType())
def learnt_text(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    """All text under the loss mask, with escapes undone."""
    rows = zip(formatted.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(["".join(unescape(x[s["start"] : s["end"]]) for s in own) for x, own in rows], pa.string())


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: turns, masked text and sizes."""
    done = format_conversations(conversations)
    read = done.select("conv_id", "formatted", turn_text("formatted").alias("turns"), learnt_text("formatted", "loss_spans").alias("learnt"))
    return read.select(
        "conv_id",
        F.regexp_count("formatted", F.lit(r"<\|im_start\|>")).cast("long").alias("n_turns"),
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all formatted conversations."""
    return conversation_digests(read_table(spark, tables_dir, "conversations"))
