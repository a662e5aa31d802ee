"""Toxicity scores from a weighted finite-state grammar over clauses.

A clause is read as a row of word classes. Small transducers rewrite it one after the other: an insult
after a target or another insult becomes an aimed insult, a target after a threat a menace, an insult
after a negation a denied one, and whatever follows a verb of saying is quoted. They are composed into one
machine, whose output classes carry the weights. An insult that stands alone in its clause is no verdict:
it takes a matched clause, or several such insults. The insults beyond a short built-in list are word stems learned from
labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import landed, read_corpus, small_batches

#: Built-in English word lists of the grammar.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "loser", "scum", "dumbass", "asshole", "bastard", "bitch", "pathetic")
THREATS = ("kill", "murder", "strangle", "stab", "shoot", "hurt", "destroy")
TARGETS = ("you", "your", "yours", "he", "him", "she", "her", "they", "them")
NEGATIONS = ("not", "no", "never", "isn't", "aren't", "don't", "won't", "neither", "nor")
REPORTS = ("said", "says", "wrote", "quoted", "claimed", "reported", "allegedly")

#: How much of an insult's own weight counts in each class; a menace has a weight of its own.
FACTORS = {"insult": 0.65, "aimed": 1.05, "quoted": 0.3, "denied": 0.2}
MENACE = 0.85
#: Weight of the built-in insults, and the score of a text without any match.
INSULT, BASE = 0.9, 0.02

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")

Transducer = tuple[tuple, dict]  # start state, {(state, class read): (next state, class written)}
CLASSES = ("insult", "threat", "target", "negation", "report", "other", "aimed", "menace", "quoted",
           "denied")


def after(trigger: str, rewrites: dict[str, str], reach: int) -> Transducer:
    """Rewrites classes that follow ``trigger`` within ``reach`` words; other words pass unchanged."""
    arcs = {}
    for left in range(reach + 1):
        for word in CLASSES:
            written = rewrites.get(word, word) if left else word
            arcs[(left,), word] = ((reach,) if word == trigger else (max(left - 1, 0),), written)
    return (0,), arcs


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that feeds what ``first`` writes to ``second``."""
    start, arcs, todo = first[0] + second[0], {}, [(first[0], second[0])]
    seen = set(todo)
    while todo:
        a, b = todo.pop()
        for word in CLASSES:
            next_a, between = first[1][a, word]
            next_b, written = second[1][b, between]
            arcs[a + b, word] = (next_a + next_b, written)
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                todo.append((next_a, next_b))
    return start, arcs


def clause_grammar() -> Transducer:
    """Targets, heaped insults, threats, negation and reported speech, composed in this order."""
    machine = compose(after("target", {"insult": "aimed"}, 4), after("insult", {"insult": "aimed"}, 8))
    machine = compose(machine, after("threat", {"target": "menace"}, 3))
    machine = compose(machine, after("negation", {"insult": "denied", "aimed": "denied", "threat": "other"}, 2))
    return compose(machine, after("report", {"insult": "quoted", "aimed": "quoted", "menace": "quoted"}, 12))


class ToxicityScorer:
    """Scores texts with the grammar and weighted insult stems; a word is an insult if it begins with one."""

    def __init__(self, stems: dict[str, float]):
        self.start, self.arcs = clause_grammar()
        self.classes = {w: name for name, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                                    ("report", REPORTS)) for w in words}
        self.stems = dict.fromkeys(INSULTS, INSULT) | stems
        insult = "|".join(map(re.escape, sorted(self.stems, key=lambda s: (-len(s), s))))
        self.insult = re.compile(insult)
        # as in _WORD, an underscore is no part of a word
        self.hint = re.compile(rf"(?<![^\W_])(?:{insult}|(?:{'|'.join(THREATS)})(?![^\W_]))")

    def harmless(self, clause: str) -> float:
        """The chance that no word of the clause is toxic in its place."""
        state, chance = self.start, 1.0
        for word in _WORD.findall(clause):
            stem = self.insult.match(word)
            state, written = self.arcs[state, "insult" if stem else self.classes.get(word, "other")]
            if written == "menace":
                chance *= 1 - MENACE
            elif stem:
                chance *= 1 - min(1.0, FACTORS[written] * self.stems[stem.group()])
        return chance

    def score(self, text: str | None) -> float:
        """0 to 1: one minus the chance that every clause is harmless. Null and empty texts score BASE."""
        chance, lowered = 1 - BASE, (text or "").lower()
        if self.hint.search(lowered):
            for clause in _CLAUSE.split(lowered):
                if self.hint.search(clause):
                    chance *= self.harmless(clause)
        return 1 - chance


#: A learned stem may count only from its second, third or fourth use in a document.
USES = (1, 2, 3, 4)


def _stem_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled document, the beginnings of its words and how many words share each, up to four."""
    for batch in batches:
        for row_id, toxic, text in zip(*(batch.column(c).to_pylist() for c in ("id", "toxic", "text"))):
            uses: Counter = Counter()
            for word, n in Counter(re.findall(r"[^\W\d_]{4,}", (text or "").lower())).items():
                for end in range(4, min(len(word), 12) + 1):
                    uses[word[:end]] += n
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(list(uses), pa.string()), "id": pa.array([row_id] * len(uses), pa.int64()),
                "toxic": pa.array([toxic == 1] * len(uses), pa.bool_()),
                "uses": pa.array([min(n, USES[-1]) for n in uses.values()], pa.int32())})


def learn_stems(labelled: DataFrame, candidates: int = 5000) -> dict[str, float]:
    """Weighted stems that mark toxic documents, from ``labelled`` (id, text, toxic), a bounded sample.

    A stem qualifies with a number of uses that toxic documents reach at least 10 times as often as
    others; its weight is such that so many uses, and two at least, each alone in its clause, make a score of 0.75. Stems are taken greedily by how
    many still unexplained toxic documents they cover, until a stem would explain too few to be more
    than a chance find. A second, stricter sweep finds the stems that the first had no more need of.
    """
    toxic_rows = labelled.filter("toxic = 1").count()
    counts = [F.count_if((F.col("uses") >= n) & (F.col("toxic") == bad)).alias(f"{name}{n}")
              for n in USES for name, bad in (("bad", True), ("good", False))]
    pure = F.greatest(*[F.when(F.col(f"good{n}") * 10 <= F.col(f"bad{n}"), F.col(f"bad{n}")).otherwise(0) for n in USES])
    rows = (labelled.mapInArrow(_stem_uses, "stem string, id long, toxic boolean, uses int").groupBy("stem")
            .agg(*counts, F.collect_list(F.when(F.col("toxic"), F.struct("id", "uses"))).alias("found"))
            .withColumn("pure", pure).filter("pure >= 2")
            .orderBy(F.desc("pure"), F.desc("bad1"), F.desc(F.length("stem")), "stem").limit(candidates).collect())
    left = [(r.stem, n, {f.id for f in r.found if f.uses >= n}, sum(f.uses for f in r.found))
            for r in rows for n in USES if r[f"bad{n}"] >= 2 and r[f"good{n}"] * 10 <= r[f"bad{n}"]]
    chosen: dict[str, float] = {}
    for least in (toxic_rows / 300, toxic_rows / 50):
        open_ids = set().union(*(ids for _, _, ids, _ in left))
        while left:
            stem, n, ids, _ = max(left, key=lambda s: (len(s[2] & open_ids), s[3], len(s[0])))
            if len(ids & open_ids) < max(2, least):
                break
            chosen[stem] = (1 - 0.25 ** (1 / max(n, 2))) / FACTORS["insult"]
            open_ids -= ids
            left = [s for s in left if not (s[0].startswith(stem) or stem.startswith(s[0]))]
    return chosen


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    toxic_rows: int = 1500, other_rows: int = 4500) -> DataFrame:
    """``id``, ``text`` and ``toxic`` of at most so many labelled texts, picked by a hash of the id.

    ``labels`` has the id and ``toxic`` (0 or 1); rows without either are left out. However often a text
    is labelled toxic, it is one row, under its smallest id, as its copies prove nothing more; the same
    holds for the others.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("digest", F.xxhash64("text"))
    distinct = landed(texts.select("id", "digest").join(known, "id").groupBy("digest", "toxic").agg(F.min("id").alias("id")))
    picked = [distinct.filter(test).orderBy(F.xxhash64("id"), "id", "digest").limit(rows)
              for test, rows in (("toxic = 1", toxic_rows), ("toxic <> 1", other_rows))]
    ids = F.broadcast(picked[0].unionByName(picked[1]))  # bounded by the two limits
    return texts.join(ids, ["id", "digest"]).dropDuplicates(["id", "digest"]).select("id", "text", "toxic")


def toxicity(spark: SparkSession, stems: dict[str, float], text: Column) -> Column:
    """The score of a text column, with the whole text scored in the tasks."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(ToxicityScorer(stems))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return score(text.cast("string"))


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are kept for measuring; a null id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Score of ``docs.text`` by a grammar learned from the labels that are not held out."""
    stems = learn_stems(sample_labelled(docs, labels.filter(~is_held_out(F.col("doc_id")))))
    return toxicity(docs.sparkSession, stems, F.col("text"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept out of the learning."""
    docs = read_corpus(spark, tables, "documents")
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         learned_score(docs, read_corpus(spark, tables, "labels")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, as whole rows."""
    return docs.filter(learned_score(docs, labels) < threshold)
