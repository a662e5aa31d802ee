"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is encoded as the sum of its halves, down to leaves that the vocabulary's own encoder takes in
one go. Two neighbours are joined by re-encoding a window around the cut. The window grows until it is
bounded on both sides by a place where the split pattern always ends a match: a non-space character
before a blank or line feed. No match, and so no merge, crosses such a place, hence the tokens outside
the window are those of the whole text. Decoding concatenates the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus, small_batches

#: Split pattern that belongs to the published GPT-2 style rank files; matches are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: A place that every split respects. ``\s`` of Python covers all white space of the split pattern.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")

#: White space too long for the pattern matcher, which keeps a stack. Unlike Python's, the split pattern's ``\s`` lacks four controls.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")


def _ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


class ByteBpe:
    """Encoder and decoder of one rank file, given as its bytes."""

    def __init__(self, ranks_file: bytes, leaf_chars: int = 1 << 15):
        self.ranks_file, ranks = ranks_file, _ranks(ranks_file)
        self.vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))
        self.leaf_chars = leaf_chars

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """The same vocabulary, with every text as one match; made for the first very long white space."""
        return tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(self.ranks_file), special_tokens={})

    def _leaf(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for space in _LONG_SPACE.finditer(text):
            # one match of the split pattern, which leaves the last character to what follows
            end = space.end() - (space.end() < len(text))
            parts += [self.vocabulary.encode_to_numpy(text[done:space.start()], disallowed_special=()),
                      self.unsplit.encode_to_numpy(text[space.start():end], disallowed_special=())]
            done = end
        parts.append(self.vocabulary.encode_to_numpy(text[done:], disallowed_special=()))
        return np.concatenate(parts).astype(np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, as one pass of the encoder over it would give."""
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low, high, reach = 0, len(text), 64
        while reach < cut:  # the last safe cut before the seam
            found = [m.start() for m in _SAFE_CUT.finditer(text, cut - reach, cut)]
            if found:
                low = found[-1]
                break
            reach *= 2
        reach = 64
        while cut + 1 + reach < len(text):  # the first one after it, with both its characters on the right
            if found := _SAFE_CUT.search(text, cut + 1, cut + 1 + reach):
                high = found.start()
                break
            reach *= 2
        inside_left = len(text[low:cut].encode())
        inside_right = len(text[cut:high].encode())
        keep = len(left) - np.searchsorted(np.cumsum(self.widths[left[::-1]]), inside_left) - 1 if inside_left else len(left)
        skip = np.searchsorted(np.cumsum(self.widths[right]), inside_right) + 1 if inside_right else 0
        return np.concatenate([left[:keep], self._leaf(text[low:high]), right[skip:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, concatenated up the tree."""
        if len(ids) <= self.leaf_chars:
            return self.vocabulary.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def _coder(ranks_file: bytes) -> ByteBpe:
    return ByteBpe(ranks_file)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names; under a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def _with_column(df: DataFrame, source: str, name: str, kind: str, ranks: bytes, convert) -> DataFrame:
    """``df`` (of known, plain columns) with ``name`` in place of ``source``, converted batch by batch."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    arrow = {"array<int>": pa.list_(pa.int32()), "binary": pa.binary()}[kind]
    others = [c for c in df.columns if c != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(
                    [convert(coder, v) for v in part.column(source)], arrow)], [*others, name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != source), f"{name} {kind}"])
    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """``id`` and the token ``ids`` of every whole text; null counts as empty and has no tokens."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return _with_column(rows, "text", "ids", "array<int>", read_ranks(folder), lambda coder, v: coder.encode(v.as_py()))


def decode_ids(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """The columns of ``encoded`` but for ``ids``, and ``decoded``: the bytes that the ids stand for; null has none."""
    return _with_column(encoded, "ids", "decoded", "binary", read_ranks(folder),
                        lambda coder, v: coder.decode(v.values.to_numpy()) if v.is_valid else b"")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = encode_texts(read_corpus(spark, tables, "documents")).select(
        "id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded).select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256",
                                      F.sha2("decoded", 256).alias("decoded_sha256"))
