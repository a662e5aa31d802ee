"""URL filtering by rules and, where no rule fits, by gradient-boosted trees on lexical features.

Everything runs as column expressions and Spark ML on the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: The shop's crawl policy.
CRAWL_RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
               Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` (host and path as one string) and ``verdict`` of the longest rule that fits, else null.

    The rules become one expression, meant for a policy of at most some hundred rules.
    """
    fits = [F.when((F.concat(F.lit("."), host).endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None))


_SHARE = "((length(url) - length(replace(url, c, ''))) / length(url))"

#: Lexical features as SQL over ``url``, ``host`` and ``path``. Entropy is in bits per character.
FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_labels": "size(split(host, '[.]'))",
    "hyphens": "regexp_count(host, '-')",
    "depth": "regexp_count(path, '/[^/]')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(url, '[?&][^=&#]+=')",
    "entropy": f"aggregate(array_distinct(filter(split(url, ''), c -> c <> '')), 0D, (sum, c) -> sum - {_SHARE} * log2({_SHARE}))",
}


def _lexical(urls: DataFrame) -> DataFrame:
    """Feature columns next to the others; a null url has the features of an empty one."""
    named = urls.withColumn("url", F.coalesce("url", F.lit("")))
    return named.withColumns({k: F.coalesce(F.expr(v).cast("double"), F.lit(0.0)) for k, v in FEATURES.items()}).withColumn(
        "suffix", F.substring_index("host", ".", -1))


class UrlClassifier:
    """Boosted trees fitted on ``labelled`` (url, host, path and ``verdict`` allow or block).

    At most ``sample_rows`` different labelled urls are used, picked by a hash of the url. Suffix statistics are the
    smoothed share of blocked urls and the number of urls of the last host label in that sample. If
    the sample has only one verdict, every url gets it; without any labelled row, all are allowed.
    """

    def __init__(self, labelled: DataFrame, sample_rows: int = 20000, trees: int = 15, depth: int = 4):
        sample = (labelled.select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("blocked"))
                  .dropna(subset=["url", "blocked"]).distinct().orderBy(F.xxhash64("url"), "url", "blocked").limit(sample_rows))
        rows = sample.persist()
        seen = {r.blocked for r in rows.select("blocked").distinct().collect()}
        self.only = ("block" if seen == {1.0} else "allow") if len(seen) < 2 else None
        self.suffixes = rows.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            F.count("*").cast("double").alias("suffix_urls"), ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
        if self.only is None:
            self.assembler = VectorAssembler(inputCols=[*FEATURES, "suffix_urls", "suffix_blocked"], outputCol="features")
            trainer = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1, checkpointInterval=-1)
            self.model = trainer.fit(self.assembler.transform(self._features(rows)).select("features", "blocked"))
        rows.unpersist()

    def _features(self, urls: DataFrame) -> DataFrame:
        suffixes = F.broadcast(self.suffixes)  # no more rows than the sample
        return _lexical(urls).join(suffixes, "suffix", "left").fillna({"suffix_urls": 0.0, "suffix_blocked": 0.5})

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with url, host and path) and the trees' ``judged`` verdict."""
        if self.only:
            return urls.withColumn("judged", F.lit(self.only))
        judged = self.model.transform(self.assembler.transform(self._features(urls)))
        return judged.withColumn("judged", F.when(F.col("prediction") == 1, "block").otherwise("allow"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page; repeated rows stay.

    The longest fitting rule decides. The urls that rules decide are the labelled ones from which the
    trees learn to judge the rest.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select("id", "url", "host", "path", "fit.*")
    trees = UrlClassifier(ruled.filter("verdict IS NOT NULL"))
    return trees.judge(ruled).select("id", "host", "path", "rule", F.coalesce("verdict", "judged").alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages of the crawl may be used, by url."""
    return filter_urls(read_corpus(spark, tables, "pages"), CRAWL_RULES).withColumnRenamed("id", "page_id")
