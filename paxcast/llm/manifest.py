"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row of it.

The rows of a group form a tree: runs of ``WIDTH`` consecutive nodes are hashed into their parent
until one node, the group's root, is left; the groups' roots form a tree of their own. A level's
siblings come from lag and lead at a fixed offset, masked by a node's slot in its run and by the
run's length, and the first node of a run hashes the parent. Windows hold ``WIDTH ** LEVELS`` rows
of one group, so a group of any size is spread over many tasks; its windows' top nodes are the rows
of the next tier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast.llm.tables import saved
from paxcast.sources.tables import read_table

WIDTH = 2
LEVELS = 10
SPAN = WIDTH ** LEVELS  # rows of one window

DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over fields, each as its length in bytes, a colon and its text; null is a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def steps_digest(steps: str | Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Rows (row, branch, node) sorted by branch and ``rank``, each with its place and its branch's size.

    The sorted rows are written; places follow from counts per written part.
    """
    order = ["branch", "rank", "node"]
    rows = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("part", F.spark_partition_id()), "sorted-leaves")
    rows = rows.select("row", "branch", "node", "part", F.col("_metadata.row_index").alias("index"))
    by_part = Window.partitionBy("branch").orderBy("part")
    parts = (rows.groupBy("branch", "part").agg(F.count("*").alias("n"), F.min("index").alias("first"))
             .select("branch", "part", (F.sum("n").over(by_part) - F.col("n") - F.col("first")).alias("shift"),
                     F.sum("n").over(Window.partitionBy("branch")).alias("size")))
    return rows.join(parts, ["branch", "part"]).select(
        "row", "branch", "node", (F.col("index") + F.col("shift")).alias("place"), "size")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Adds ``block`` (the row's window), ``steps`` up to the window's top, and ``top`` in its first row."""
    rows = nodes.withColumn("block", F.expr(f"place div {SPAN}")).withColumn("top", F.col("node"))
    ordered = Window.partitionBy("branch", "block").orderBy("place")
    for level in range(LEVELS):
        step = WIDTH ** level
        slot, count = F.expr(f"place div {step} % {WIDTH}"), F.expr(f"(size + {step - 1}) div {step}")
        length = F.least(F.lit(WIDTH), count - F.expr(f"place div {step}") + slot)
        beside = lambda there, node: F.when(there, node).otherwise("")
        before = F.concat(*[beside(slot >= k, F.lag("top", k * step).over(ordered)) for k in range(WIDTH - 1, 0, -1)])
        after = F.concat(*[beside(slot + k < length, F.lead("top", k * step).over(ordered)) for k in range(1, WIDTH)])
        rows = rows.withColumns({"before": before, "after": after})
        here = (F.col("place") % step == 0) & (count > 1)
        rows = rows.withColumn(f"step{level}", F.when(here, F.struct("before", "after"))).withColumn(
            "top", F.when(count == 1, F.col("top")).when(here & (slot == 0), F.sha2(F.concat("top", "after"), 256)))
    # The last node at or before a row is the row's ancestor on that level.
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = F.array(*[F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)])
    return rows.select(*nodes.columns, "block", "top", F.filter(steps, lambda s: s.isNotNull()).alias("steps"))


def _tree(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves (row, branch, steps) with all steps in their branch, and each branch's root."""
    placed = _placed(leaves)
    largest = placed.agg(F.max("size")).first()[0] or 0
    tiers = [_climbed(placed)]
    while True:
        tops = saved(tiers[-1].where(f"place % {SPAN} = 0").select(
            "branch", F.col("block").alias("place"), F.expr(f"(size + {SPAN - 1}) div {SPAN}").alias("size"),
            F.col("top").alias("node")), "tops")
        if largest <= SPAN:
            break
        largest = -(-largest // SPAN)
        tiers.append(_climbed(tops))

    def lifted(above: DataFrame, tier: DataFrame) -> DataFrame:
        above = above.select("branch", F.col("place").alias("block"), F.col("steps").alias("more"))
        return tier.join(above, ["branch", "block"]).withColumn("steps", F.concat("steps", "more")).drop("more")

    return reduce(lifted, reversed(tiers)), tops.select("branch", F.col("node").alias("root"))


def with_proofs(leaves: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """The rows with ``subroot`` (their group's root), ``root`` (the dataset's) and ``steps``.

    ``leaf`` holds each row's digest. ``steps`` is the proof: the siblings before and after each node
    from the leaf to the root. Groups are ordered by name, the null group first. Rows of a group are
    ordered by ``order``, nulls first, and equal ones by digest, so neither storage order nor repeated
    rows change a root. Columns named subroot, root or steps are replaced. An empty table has no rows
    and no root.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    branch = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows, subroots = _tree(leaves.select(F.struct(*kept).alias("row"), branch.alias("branch"),
                                         F.col(order).alias("rank"), F.col(leaf).alias("node")))
    branches, roots = _tree(subroots.select(F.struct("branch", "root").alias("row"), F.lit("").alias("branch"),
                                            F.col("branch").alias("rank"), F.col("root").alias("node")))
    above = branches.join(roots, "branch").select("row.branch", F.col("row.root").alias("subroot"), "root",
                                                  F.col("steps").alias("more"))
    return rows.join(above, "branch").select("row.*", "subroot", "root", F.concat("steps", "more").alias("steps"))


def document_leaves(docs: DataFrame, **more: Column) -> DataFrame:
    """Each document's doc_id, lang and ``leaf``, and further columns; written once, as texts are long."""
    return saved(docs.select("doc_id", "lang", row_digest(*DOCUMENT_FIELDS).alias("leaf"),
                             *[column.alias(name) for name, column in more.items()]), "leaves")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents table: digest, roots and proof of every document."""
    return with_proofs(document_leaves(read_table(spark, folder, "documents")))
