"""Chat formatting for training: template, token ids and an offset-aligned loss mask.

A conversation is rendered as a whole and encoded once with character offsets. The spans of the
assistant's texts are then intersected with the tokens' spans by binary search. Markers are tokens of
their own, so a text never shares a token with one. Marker-like strings inside texts are escaped:
``<|`` becomes ``<\\|``, and one more backslash is added where there are some already.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
TOKENIZER_FILE = "byte_bpe_50k.json"

_TURNS = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation of (role, text) turns, and the sorted spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted conversation was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """True for the tokens (sorted, by character span) that overlap one of the sorted ``spans``."""
    first, last = np.searchsorted(ends, spans[:, 0], "right"), np.searchsorted(starts, spans[:, 1], "left")
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    return np.cumsum(steps)[:-1] > 0


def learned_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped text under each unbroken run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a leading blank belongs to its token
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """One training example per ``conv_id``: ``formatted``, token ``ids``, their ``starts`` and ``ends`` and ``loss``.

    ``rows`` has conv_id, turn, role and text. Turns are ordered by turn, then role and text, null first;
    a null role or text counts as empty, repeated rows are repeated turns and rows without conv_id form a
    conversation. A conversation is one training example and must fit a task's memory. The tokenizer's
    definition is read from ``folder``, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())  # under two megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
                text, spans = render([(t["role"] or "", t["text"] or "") for t in turns.as_py()])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id.as_py()], pa.int64()), pa.array([text]), *(pa.array([c], pa.list_(pa.int32())) for c in (
                        encoded.ids, starts, ends)), pa.array([loss_mask(starts, ends, spans)], pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    turns = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(run, "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, "
                                 "loss array<boolean>")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples say when they are read back: turns, learned text and length of each conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, *arrays in zip(*(batch.column(c) for c in ("conv_id", "formatted", "starts", "ends", "loss"))):
                text, turns = text.as_py(), read_turns(text.as_py())
                learned = "".join(learned_texts(text, *(a.values.to_numpy(zero_copy_only=False) for a in arrays)))
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append({"conv_id": conv_id.as_py(), "n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                             "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                             "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return examples.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                    "formatted_chars long")
