"""Job-graph analysis: the paths of a graph of steps, the order to run them in, and its cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.tables import read_table


def leaf_paths(edges: DataFrame, src: str = "src", dst: str = "dst", max_hops: int | None = None) -> DataFrame:
    """All paths from a root (no incoming edge) to a leaf (no outgoing edge) of a DAG.

    Paths grow one hop per round by joining their last node with the edges;
    finished paths leave the frontier. Each round's frontier is checkpointed
    to the shared folder so the plan does not grow with the depth. Stops when
    the frontier is empty (a DAG of n nodes has paths of at most n - 1 hops).
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct()
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = e.select(F.col("a").alias("n")).union(e.select(F.col("b").alias("n"))).distinct()
    roots = nodes.join(e.select(F.col("b").alias("n")), "n", "left_anti")
    leaves = e.select(F.col("b").alias("n")).distinct().join(e.select(F.col("a").alias("n")), "n", "left_anti")
    frontier = roots.select(F.array("n").alias("nodes"), F.col("n").alias("last"))
    done = spark.createDataFrame([], "nodes array<string>")
    limit = max_hops if max_hops is not None else nodes.count()
    for _ in range(limit + 1):
        finished = frontier.join(leaves.withColumnRenamed("n", "last"), "last", "left_semi").select("nodes")
        done = done.unionByName(finished)
        step = frontier.join(e, frontier["last"] == e["a"]) \
            .select(F.concat("nodes", F.array("b")).alias("nodes"), F.col("b").alias("last"))
        frontier = step.checkpoint()
        if frontier.isEmpty():
            break
    return done.select(F.array_join("nodes", "-").alias("path"), "nodes",
                       (F.size("nodes") - 1).cast("int").alias("hops"))


def flow_leaf_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """All root-to-leaf paths of the job-step graph."""
    return leaf_paths(read_table(spark, base_dir, "flow_edges"))


FLOW_LEAF_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM flow_edges),
roots AS (SELECT DISTINCT src AS n FROM e WHERE src NOT IN (SELECT dst FROM e)),
p(nodes, last) AS (SELECT [n], n FROM roots UNION ALL SELECT list_append(nodes, dst), dst FROM p JOIN e ON p.last = e.src)
SELECT array_to_string(nodes, '-') AS path, nodes, CAST(len(nodes) - 1 AS INTEGER) AS hops
FROM p WHERE last NOT IN (SELECT src FROM e)
"""


def _landed(df: DataFrame) -> DataFrame:
    """Computed once into the shared folder, so that a round's plan does not hold those of all rounds before it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def step_order(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """When each step can run: ``step``, ``in_cycle``, ``level`` and ``chain``.

    ``level`` is the length of the longest path that ends at the step and ``chain`` one such path. Every round
    settles the steps that wait for no other and hands their chains on, so the rounds are as many as there are levels. Steps that
    never settle are in a cycle or come after one: they have no level, and ``in_cycle`` tells which are which.
    """
    e = _landed(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    waits = e.groupBy(F.col("b").alias("step")).agg(F.count("*").alias("waits"))
    open_steps = _landed(e.select(F.explode(F.array("a", "b")).alias("step")).distinct().join(waits, "step", "left").select(
        "step", F.coalesce("waits", F.lit(0)).alias("waits"), F.expr("named_struct('level', 0, 'chain', cast(array() AS array<string>))").alias("best")))
    order = None
    while not (ready := open_steps.filter("waits = 0")).isEmpty():
        ready = ready.select("step", F.col("best.level").alias("level"), F.concat("best.chain", F.array("step")).alias("chain"))
        order = ready if order is None else order.unionByName(ready)
        passed = ready.join(e, F.col("step") == F.col("a")).groupBy("b").agg(
            F.count("*").alias("n"), F.max(F.struct((F.col("level") + 1).alias("level"), "chain")).alias("offer"))
        open_steps = _landed(open_steps.filter("waits > 0").join(passed, F.col("step") == F.col("b"), "left").select(
            "step", (F.col("waits") - F.coalesce("n", F.lit(0))).alias("waits"), F.greatest("best", "offer").alias("best")))
    cyclic = steps_in_cycles(open_steps.select("step"), e).withColumn("in_cycle", F.lit(True))
    blocked = open_steps.join(cyclic, "step", "left").select(
        "step", F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"), F.lit(None).cast("int").alias("level"),
        F.lit(None).cast("array<string>").alias("chain"))
    return blocked if order is None else blocked.unionByName(order.withColumn("in_cycle", F.lit(False)))


def steps_in_cycles(steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Those of ``steps`` that can be reached from themselves over ``edges`` (a, b) between them.

    Each round labels every step with the smallest step that reaches it. The steps that also reach their own label
    make up one strongly connected component with it, and leave; a component with an edge inside is cyclic.
    """
    found, left = steps.limit(0), steps
    while not left.isEmpty():
        inside = _landed(edges.join(left, F.col("a") == F.col("step"), "left_semi").join(left, F.col("b") == F.col("step"), "left_semi"))
        labels = _spread(left.select("step", F.col("step").alias("label")), inside)
        kin = inside.join(labels.toDF("a", "label"), "a").join(labels.toDF("b", "other"), "b").filter("label = other")
        reaching = _closure(labels.filter("step = label"), _landed(kin.select("a", "b", "label")))
        members = reaching.select("step", "label")
        within = kin.join(members.toDF("a", "label"), ["a", "label"], "left_semi").join(members.toDF("b", "label"), ["b", "label"], "left_semi")
        found = _landed(found.unionByName(within.select(F.col("a").alias("step")).distinct()))
        left = _landed(left.join(members, "step", "left_anti"))
    return found


def _spread(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Hands labels along the edges until every step has the smallest one that reaches it."""
    while True:
        offers = edges.join(labels, F.col("a") == F.col("step")).groupBy("b").agg(F.min("label").alias("offer"))
        spread = _landed(labels.join(offers, F.col("step") == F.col("b"), "left").select("step", F.least("label", "offer").alias("label"), (
            F.coalesce(F.col("offer") < F.col("label"), F.lit(False))).alias("moved")))
        labels = spread.drop("moved")
        if spread.filter("moved").isEmpty():
            return labels


def _closure(members: DataFrame, edges: DataFrame) -> DataFrame:
    """``members`` (step, label) and all steps that reach them over edges (a, b, label) of the same label."""
    latest = members = _landed(members)
    while not latest.isEmpty():
        before = edges.join(latest.toDF("b", "label"), ["b", "label"]).select(F.col("a").alias("step"), "label").distinct()
        latest = _landed(before.join(members, ["step", "label"], "left_anti"))
        members = _landed(members.unionByName(latest))
    return members


def flow_step_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order in which the job steps can run, with the longest chain before each and the cycles among them."""
    return step_order(read_table(spark, base_dir, "flow_edges")).select("step", "in_cycle", "level", "chain")
