"""Merkle manifest of a document table, with proofs for single documents.

Every document is a leaf.  The leaves of a group (for instance a source) form a
tree, in which runs of consecutive nodes are hashed into their parent, and the
groups' roots form one more tree above.  Only every few levels are stored.  A
proof needs the levels between too: each aligned subtree below a stored node is
hashed again from the stored nodes under it, in one task, its siblings are handed
out, and it is forgotten.

A group with most of the documents is no special case, as subtrees hold a bounded
number of nodes and positions come from sorted slices of the whole table.

Defined cases: documents without a group form a group of their own, which comes
first; rows with the same key lie side by side, in the order of their digests; a
table without documents has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import stored

#: Nodes hashed into one parent, and levels between two stored ones.
FANOUT, LEVELS_APART = 3, 6
STEPS = "array<struct<before: string, after: string>>"
STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])


def digest(*columns: Column | str) -> Column:
    """SHA-256 over the values as text, each behind its length in bytes (null: a dash)."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(width: int) -> int:
    """Levels from ``width`` neighbouring nodes up to their root."""
    levels = 0
    while width > 1:
        width, levels = -(-width // FANOUT), levels + 1
    return levels


def hash_run(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def subtree(digests: list[str], levels: int) -> list[list[str]]:
    """The given nodes and every level above them."""
    out = [digests]
    for _ in range(levels):
        out.append([hash_run(out[-1][i:i + FANOUT]) for i in range(0, len(out[-1]), FANOUT)])
    return out


def _rebuilt(nodes: pa.Table, apart: int) -> tuple[pa.Table, list[list[str]]]:
    """The nodes below one stored parent in order, and the levels up to it."""
    nodes = nodes.sort_by("position")
    return nodes, subtree(nodes["digest"].to_pylist(), min(apart, levels_above(nodes["width"][0].as_py())))


def _parent(nodes: pa.Table, apart: int) -> pa.Table:
    """The stored node above some nodes; a root stands for itself."""
    nodes, levels = _rebuilt(nodes, apart)
    width = -(-nodes["width"][0].as_py() // FANOUT ** (len(levels) - 1))
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() // FANOUT**apart],
                     "width": pa.array([width], pa.int64()), "digest": levels[-1]})


def _siblings(nodes: pa.Table, above: pa.Table, apart: int) -> pa.Table:
    """The nodes with all steps of their proofs: those up to the stored parent, then the parent's own."""
    nodes, levels = _rebuilt(nodes, apart)
    upper = above["proof"][0].as_py()
    before, after = [], []
    for i in range(len(nodes)):
        for level in levels[:-1]:
            first = i - i % FANOUT
            before.append("".join(level[first:i]))
            after.append("".join(level[i + 1:first + FANOUT]))
            i //= FANOUT
        before += [s["before"] for s in upper]
        after += [s["after"] for s in upper]
    steps = len(levels) - 1 + len(upper)
    proof = pa.ListArray.from_arrays(pa.array(range(0, steps * len(nodes) + 1, steps) if steps else [0] * (len(nodes) + 1), pa.int32()),
                                     pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(STEP_TYPE)))
    nodes = nodes.append_column("proof", proof)
    for name in above.column_names:
        if name not in ("tree", "position", "proof"):
            nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes


def _positions(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves(tree, digest, ...)`` with the ``position`` of each in its tree and the tree's ``width``."""
    by = ["tree", *order, "digest"]
    rows = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "leaves")
    # A slice is what one task has sorted, so there are few slices of any tree.
    rows = rows.withColumn("slice", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    slices = (rows.groupBy("tree", "slice").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("tree", "slice", F.sum("n").over(tree).alias("width"),
                      (F.sum("n").over(tree.orderBy("slice")) - F.col("n") - F.col("first")).alias("shift")))
    return rows.join(slices, ["tree", "slice"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "slice", "shift")


@dataclass
class Forest:
    """Trees by their stored levels, leaves first; every level also holds the roots below it."""

    levels: list[DataFrame]
    apart: int = LEVELS_APART

    @classmethod
    def write(cls, leaves: DataFrame, order: Sequence[str], path: str, apart: int = LEVELS_APART) -> Forest:
        """Hash ``leaves(tree, digest, ...)`` up to one root for each tree."""
        _positions(leaves, order).write.parquet(f"{path}/stored_level_0")
        forest = cls.read(leaves.sparkSession, path, apart, 1)
        for i in range(1, forest.depth() + 1):
            nodes = forest.levels[-1].select("tree", "position", "width", "digest").groupBy("tree", forest.parent())
            nodes.applyInArrow(lambda some: _parent(some, apart), "tree string, position long, width long, digest string").write.parquet(f"{path}/stored_level_{i}")
            forest = cls.read(leaves.sparkSession, path, apart, i + 1)
        return forest

    @classmethod
    def read(cls, spark: SparkSession, path: str, apart: int = LEVELS_APART, levels: int | None = None) -> Forest:
        """Stored trees."""
        levels = levels or 1 + cls.read(spark, path, apart, 1).depth()
        return cls([spark.read.parquet(f"{path}/stored_level_{i}") for i in range(levels)], apart)

    def depth(self) -> int:
        """Stored levels above the leaves."""
        return -(-levels_above(self.levels[0].agg(F.max("width")).first()[0] or 0) // self.apart)

    def parent(self) -> Column:
        """Position of the stored node above."""
        return F.floor(F.col("position") / FANOUT**self.apart)

    def prove(self, above: DataFrame) -> DataFrame:
        """The leaves with their ``proof``, which ends with that of their tree in ``above(tree, proof, ...)``.

        Further columns of ``above`` are handed down to the leaves.
        """
        above = above.withColumn("position", F.lit(0).cast("long"))
        more = [c for c in above.columns if c not in ("tree", "position", "proof")]
        apart = self.apart

        def siblings(nodes: pa.Table, above: pa.Table) -> pa.Table:
            return _siblings(nodes, above, apart)

        # The level of the roots needs no steps of its own; a lone leaf is one as well.
        for nodes in reversed(self.levels[:max(1, len(self.levels) - 1)]):
            schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema], f"proof {STEPS}", *[f"{c} string" for c in more]])
            found = nodes.groupBy("tree", self.parent()).cogroup(above.groupBy("tree", "position")).applyInArrow(siblings, schema)
            above = found.select("tree", "position", "proof", *more)
        return found


@dataclass
class Manifest:
    """Trees of the documents of each group, and the tree of the groups."""

    documents: Forest
    groups: Forest

    @classmethod
    def write(cls, leaves: DataFrame, path: str, group: str = "source", key: str = "doc_id", apart: int = LEVELS_APART) -> Manifest:
        """Store the manifest of ``leaves(group, key, digest, ...)`` in a new folder; further columns stay with the leaves."""
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        documents = Forest.write(leaves.withColumn("tree", tree), [key], f"{path}/documents", apart)
        roots = documents.levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        return cls(documents, Forest.write(roots, ["group"], f"{path}/groups", apart))

    @classmethod
    def read(cls, spark: SparkSession, path: str, apart: int = LEVELS_APART) -> Manifest:
        """A stored manifest."""
        return cls(Forest.read(spark, f"{path}/documents", apart), Forest.read(spark, f"{path}/groups", apart))

    def root(self) -> str | None:
        """The digest that stands for the whole table."""
        top = self.groups.levels[-1].first()
        return top and top.digest

    def proofs(self) -> DataFrame:
        """Every leaf with ``subroot`` (of its group), ``root`` and ``proof``: the digests beside its path, from the leaf up."""
        top = self.groups.levels[-1].select("tree", F.array().cast(STEPS).alias("proof"), F.col("digest").alias("root"))
        groups = self.groups.prove(top).select(F.col("group").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
        return self.documents.prove(groups).drop("tree", "position", "width")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
