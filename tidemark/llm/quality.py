"""Document quality from weak labels.

Overlapping heuristics vote good, bad or nothing on every document. Expectation-maximisation over the
counts of vote patterns estimates how often each heuristic is right, and so the probability that a
document with a given pattern is good. These probabilities are the labels of a linear scorer over
hashed words and word shapes, which then scores every whole text by itself.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import landed, read_corpus

GOOD, BAD, NONE = 1, 0, -1
DIMENSIONS = 1 << 16
HEURISTICS = ("symbols", "stutter", "capitals", "sentences", "wordless", "word_length", "lines")


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value < good_below else BAD if value > bad_above else NONE


#: Byte classes of a word's shape: letters, capitals and digits stand for all of their kind.
_SHAPES = bytes(97 if chr(c).islower() or c > 127 else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else c for c in range(256))


class Words:
    """The words of a text and their shapes, each with its number of uses."""

    def __init__(self, text: str | None):
        self.raw = (text or "").encode()
        self.shaped = self.raw.translate(_SHAPES)
        words = self.raw.split()
        self.words, self.shapes, self.total = Counter(words), Counter(self.shaped.split()), len(words)
        self.stutters = sum(map(eq, words, words[1:]))


def votes(text: Words) -> list[int]:
    """The heuristics' votes in the order of HEURISTICS; a text without words only gets a bad one for word length."""
    if not text.total:
        return [BAD if name == "word_length" else NONE for name in HEURISTICS]
    capitals, total = text.shaped.count(b"A"), text.total
    letters = capitals + text.shaped.count(b"a")
    chars = len(text.raw) - text.raw.count(b" ") - text.raw.count(b"\n")
    wordless = sum(n for shape, n in text.shapes.items() if b"a" not in shape and b"A" not in shape and b"0" not in shape)
    ended = sum(n for shape, n in text.shapes.items() if shape[-1] in b".!?")
    lines = [line for line in text.raw.split(b"\n") if line]
    return [
        _vote(1 - letters / chars, 0.1, 0.2),
        _vote(text.stutters / total, 0.03, 0.08),
        _vote(capitals / max(letters, 1), 0.1, 0.4),
        _vote(total / max(ended, 1), 25, 80) if total >= 20 else NONE,
        _vote(wordless / total, 0.02, 0.15),
        _vote(abs(letters / total - 6.5), 3.5, 5.5),
        _vote(1 - len(set(lines)) / len(lines), 0.2, 0.5) if len(lines) >= 4 else NONE,
    ]


def hashed_features(text: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed positions and values: shares of the words, of the ends of their shapes and of words said twice in a row.

    The bias is at position 0; shares are drawn towards zero in short texts. A position may occur more
    than once; its values then add up.
    """
    ends = Counter()
    for shape, n in text.shapes.items():
        ends[shape[:1] + shape[-2:]] += n
    at = [zlib.crc32(w) for w in text.words] + [zlib.crc32(b"shape " + e) for e in ends] + [zlib.crc32(b"said twice")]
    share = np.array([*text.words.values(), *ends.values(), text.stutters], np.float32) / (text.total + 10)
    return np.r_[0, 1 + np.array(at, np.int64) % (DIMENSIONS - 1)], np.r_[np.float32(1), share]


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of a good document for each row of votes, by expectation-maximisation.

    Each heuristic has its own chances of voting good, bad or nothing on good and on bad documents. The
    start is the share of good votes, which also settles which class is the good one.
    """
    good, bad = (patterns == GOOD).sum(1), (patterns == BAD).sum(1)
    posterior = (good + 1) / (good + bad + 2)
    cast = np.stack([patterns == v for v in (GOOD, BAD, NONE)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for weight in (counts * posterior, counts * (1 - posterior)):
            chances = (np.einsum("p,phv->hv", weight, cast) + 0.1) / (weight.sum() + 0.3)
            logs.append(np.einsum("phv,hv->p", cast, np.log(chances)) + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        posterior = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return posterior


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 60, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, by full-batch steps with a step size per weight."""
    row = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
    column, value = np.concatenate([at for at, _ in rows]), np.concatenate([share for _, share in rows])
    weights, squares = np.zeros(DIMENSIONS), np.full(DIMENSIONS, 1e-12)
    for _ in range(passes):
        error = (1 / (1 + np.exp(-np.bincount(row, value * weights[column], len(rows)))) - labels) / len(rows)
        slope = np.bincount(column, value * error[row], DIMENSIONS) + 1e-6 * weights
        squares += slope ** 2
        weights -= rate * slope / np.sqrt(squares)
    return weights


def quality_weights(docs: DataFrame, id_col: str, text_col: str, sample_rows: int = 6000) -> np.ndarray:
    """The scorer's weights: votes are counted over all documents, features come from ``sample_rows`` at most."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["".join("-01"[v + 1] for v in votes(Words(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("order"), pa.array(found, pa.string())], ["order", "votes"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, share = zip(*[hashed_features(Words(t.as_py())) for t in batch.column("text")]) if batch.num_rows else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("order"), pa.array(at, pa.list_(pa.int64())), pa.array(share, pa.list_(pa.float32()))], ["order", "at", "share"])

    rows = docs.select(F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).cast("string").alias("text"))
    cast = landed(rows.mapInArrow(vote, "order long, votes string"))
    counted = cast.groupBy("votes").count().orderBy("votes").collect()  # 3 ** 7 patterns at most
    if not counted:
        return np.zeros(DIMENSIONS)
    patterns = np.array([["-01".index(v) - 1 for v in r.votes] for r in counted])
    good = dict(zip((r.votes for r in counted), pattern_posteriors(patterns, np.array([r["count"] for r in counted], float))))
    picked = cast.dropDuplicates(["order"]).orderBy("order").limit(sample_rows)
    sample = rows.join(F.broadcast(picked.select("order")), "order").dropDuplicates(["order"]).mapInArrow(
        features, "order long, at array<long>, share array<float>").join(picked, "order").orderBy("order").collect()
    return fit_scorer([(np.array(r["at"]), np.array(r["share"])) for r in sample], np.array([good[r.votes] for r in sample]))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **sample: int) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every document.

    Null and empty texts have no words and score 0. Repeated rows are scored alike. An empty table gives
    an empty result.
    """
    weights = docs.sparkSession.sparkContext.broadcast(quality_weights(docs, id_col, text_col, **sample))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in map(Words, texts):
            at, share = hashed_features(text)
            out.append(1 / (1 + np.exp(-share @ weights.value[at])) if text.total else 0.0)
        return pd.Series(out, dtype="float64")

    return docs.select(F.col(id_col).alias("id"), score(F.col(text_col).cast("string")).alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    scored = score_quality(read_corpus(spark, tables, "documents"))
    return scored.select(F.col("id").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("kept"))
