"""Near-duplicate embeddings through product quantisation.

Vectors are scaled to length one.  Centroids learned from a bounded sample cut
each label's vectors into inverted lists, and codebooks for parts of the
dimensions encode what a vector differs from its centroid.  Lists are stored as
blocks of bounded size, and every two blocks of a label meet in some task, which
reads them from the shared folder.  So each vector moves once, however many
blocks its label has.  Of two lists only vectors near the plane between their
centroids are compared (one that lies beyond it is at least as far away as that
plane).  The distance to what a code stands for, less the stored error of the
code, then drops what is out of reach.  Both bounds are exact, so no link is
missed.  What remains is compared by the exact cosine in double precision.

Equal vectors are searched once and counted as often as they occur.  Two blocks
hand on link counts and one link per linked vector instead of all pairs.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components, and vectors without a label, link with nothing; vectors of different
lengths are never compared; repeated ids are counted row by row.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from kirana.llm.components import connected_components, local_roots
from kirana.llm.storage import stored

MIN_COSINE = 0.93
SAMPLE_VECTORS, LIST_VECTORS, MAX_LISTS, BLOCK_VECTORS = 16_384, 8192, 4096, 16_384
PARTS, CODES, QUERIES = 32, 64, 256
#: Room for rounding in single precision.
SLACK = 1e-4


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` groups of points (Lloyd's algorithm)."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre."""
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(points[i:i + 4096], centres).argmin(1) for i in range(0, len(points), 4096)]
                          or [np.zeros(0, np.int64)])


@dataclass
class Quantizer:
    """Centroids of the inverted lists and codebooks of the residuals' parts."""

    centres: np.ndarray
    books: list[np.ndarray]

    def lists(self, units: np.ndarray) -> np.ndarray:
        """The list of each vector."""
        return _nearest(units, self.centres)

    def near_plane(self, units: np.ndarray, own: int, other: int, radius: float) -> np.ndarray:
        """Positions of the vectors in list ``own`` that can have one of list ``other`` within the radius."""
        if own == other:
            return np.arange(len(units))
        to_own, to_other = _distances(units, self.centres[[own, other]]).T
        gap = np.linalg.norm(self.centres[own] - self.centres[other])
        return np.flatnonzero(to_other - to_own <= 2 * (radius + SLACK) * gap + SLACK)

    def encode(self, units: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in one list, and how far each lies from what its codes stand for."""
        parts = np.array_split(units - self.centres[own], len(self.books), axis=1)
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)], 1).astype(np.uint8)
        return codes, np.linalg.norm(units - self.decode(codes, own), axis=1)

    def decode(self, codes: np.ndarray, own: int) -> np.ndarray:
        """What the codes of vectors in one list stand for."""
        return np.concatenate([b[c] for b, c in zip(self.books, codes.T, strict=True)], 1) + self.centres[own]


def fit_quantizer(units: np.ndarray, lists: int) -> Quantizer:
    """Learn the lists and codebooks from a sample of unit vectors."""
    centres = _means(units, max(1, min(lists, len(units))))
    residuals = units - centres[_nearest(units, centres)]
    parts = np.array_split(residuals, min(PARTS, units.shape[1]), axis=1)
    return Quantizer(centres, [_means(p, min(CODES, len(p))) for p in parts])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one."""
    points = _matrix(column, width)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@F.arrow_udf(BinaryType())
def digest_of(column: pa.Array) -> pa.Array:
    """A digest of each vector's components."""
    values = column.flatten().to_numpy()
    ends = np.cumsum(pc.fill_null(column.value_lengths(), 0).to_numpy()) * values.itemsize
    data, start, out = memoryview(values.tobytes()), 0, []
    for end, valid in zip(ends.tolist(), column.is_valid().to_pylist(), strict=True):
        out.append(hashlib.blake2b(data[start:end], digest_size=16).digest() if valid else None)
        start = end
    return pa.array(out, pa.binary())


@dataclass
class Block:
    """Different vectors of one label and list."""

    list: int
    node: np.ndarray
    copies: np.ndarray
    codes: np.ndarray
    errors: np.ndarray
    points: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.linalg.norm(self.points, axis=1)
        self.units = self.points / self.lengths[:, None]


def links_between(model: Quantizer, left: Block, right: Block | None, min_cosine: float) -> pa.Table:
    """Linked vectors of two blocks, or within one, with their numbers of links and the first vector they lead to."""
    radius, within = math.sqrt(2 - 2 * min_cosine), right is None
    right = left if within else right
    ask = model.near_plane(left.units, left.list, right.list, radius)
    base = model.near_plane(right.units, right.list, left.list, radius)
    coded, errors = model.decode(right.codes[base], right.list), right.errors[base]
    # A squared distance within reach, solved for the inner product.
    least = ((1 + (coded**2).sum(1) - (radius + errors + SLACK)**2) / 2 - SLACK).astype(np.float32)
    queries, coded = left.units[ask].astype(np.float32), coded.astype(np.float32)
    node = left.node if within else np.concatenate([left.node, right.node])
    shift = 0 if within else len(left.node)
    links, roots = np.zeros(len(node), np.int64), np.arange(len(node))
    for at in range(0, len(ask), QUERIES):
        first = at if within else 0
        reached = queries[at:at + QUERIES] @ coded[first:].T >= least[first:]
        i, j = np.divmod(np.flatnonzero(reached), reached.shape[1])
        a, b = ask[at + i], base[first + j]
        if within:
            a, b = a[a < b], b[a < b]
        for some in range(0, len(a), 1 << 15):
            x, y = a[some:some + (1 << 15)], b[some:some + (1 << 15)]
            near = (np.einsum("ij,ij->i", left.points[x], right.points[y]) / (left.lengths[x] * right.lengths[y])
                    >= min_cosine)
            x, y = x[near], y[near]
            np.add.at(links, x, right.copies[y])
            np.add.at(links, y + shift, left.copies[x])
            roots = local_roots(len(node), x, y + shift, roots)
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "root": node[roots[linked]], "links": links[linked]})


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vectors(vec_id, embedding, label)`` -> ``vec_id, n_links, component_id``."""
    kind = "float" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Adding zero makes -0.0 and 0.0 the same.
    vectors = vectors.select("vec_id", "label", F.when(usable, F.transform(
        "embedding", lambda x: x.cast(kind) + F.lit(0.0).cast(kind))).alias("embedding"))
    # Later joins need only a digest of the vector.
    digest = digest_of("embedding").alias("digest")
    distinct = stored(vectors.where("embedding is not null").groupBy("label", "embedding")
                      .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                      .withColumn("node", F.monotonically_increasing_id()), "vectors")
    n, labels, width = distinct.agg(F.count("*"), F.count_distinct("label"), F.max(F.size("embedding"))).first()
    if not n:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = (distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_VECTORS / n))
              .select("embedding").toArrow()["embedding"].combine_chunks())
    model = fit_quantizer(_units(sample, width) if len(sample) else np.eye(1, width),
                          min(MAX_LISTS, math.ceil(n / labels / LIST_VECTORS)))

    @F.arrow_udf("int")
    def list_of(column: pa.Array) -> pa.Array:
        return pa.array(model.lists(_units(column, width)), pa.int32())

    def pack(cell: pa.Table) -> pa.Table:
        first = cell.slice(0, 1).select(["label", "size", "list", "part", "others"])
        column = cell["embedding"].combine_chunks()
        codes, errors = model.encode(_units(column, width), cell["list"][0].as_py())
        for name, values in {"node": cell["node"].to_numpy(), "copies": cell["copies"].to_numpy(), "codes": codes,
                             "errors": errors, "points": column.flatten().to_numpy()}.items():
            first = first.append_column(name, pa.array([values.tobytes()], pa.binary()))
        return first

    listed = distinct.select("label", F.size("embedding").alias("size"), list_of("embedding").alias("list"),
                             "embedding", "node", "copies")
    parts = (listed.groupBy("label", "size", "list").count()
             .withColumn("parts", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")))
    # Labels of a single block need no row here.
    several = parts.groupBy("label", "size").agg(F.sum("parts").alias("blocks"), F.collect_list(F.struct("list", "parts")).alias("lists"))
    several = stored(several.where("blocks > 1").select("label", "size", F.inline("lists")), "blocks_of_lists")
    label = distinct.schema["label"].dataType.simpleString()
    blocks = stored(
        listed.join(several, ["label", "size", "list"], "left")
        .withColumn("part", F.coalesce(F.pmod(F.hash("node"), F.col("parts")), F.lit(0)))
        .select("label", "size", "list", "part", F.col("parts").isNotNull().alias("others"), "embedding", "node", "copies")
        .groupBy("label", "size", "list", "part").applyInArrow(
            pack, f"label {label}, size int, list int, part int, others boolean, node binary, copies binary, codes binary, errors binary, points binary"),
        "vector_blocks")

    def block(row: dict, side: str) -> Block:
        values = np.frombuffer(row[f"{side}points"], np.float32 if kind == "float" else np.float64).astype(np.float64)
        points = np.zeros((len(values) // row["size"], width))
        points[:, :row["size"]] = values.reshape(-1, row["size"])
        return Block(row[f"{side}list"], np.frombuffer(row[f"{side}node"], np.int64),
                     np.frombuffer(row[f"{side}copies"], np.int64),
                     np.frombuffer(row[f"{side}codes"], np.uint8).reshape(len(points), -1),
                     np.frombuffer(row[f"{side}errors"], np.float64), points)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                other = block(row, "other_") if "other_node" in row else None
                yield from links_between(model, block(row, ""), other, min_cosine).to_batches()

    columns = ["list", "node", "copies", "codes", "errors", "points"]
    several = blocks.where("others").withColumn("place", F.struct("list", "part")).drop("part", "others")
    right = several.select("label", "size", *[F.col(c).alias(f"other_{c}") for c in [*columns, "place"]])
    # Each task reads its two parts of the stored blocks; a shuffle would copy every block once per other block.
    pairs = (several.hint("shuffle_replicate_nl").join(right, ["label", "size"]).where("place < other_place")
             .select("size", *columns, *[f"other_{c}" for c in columns]))
    schema = "node long, root long, links long"
    found = stored(blocks.select("size", *columns).mapInArrow(compare, schema).unionAll(pairs.mapInArrow(compare, schema))
                   .groupBy("node", "root").agg(F.sum("links").alias("links")), "vector_links")
    nodes = distinct.select("label", digest, "first_id", "copies", "node")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = stored(rooted.join(names, "root").join(totals, "node", "left")
                    .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "linked")
    return vectors.select("vec_id", "label", digest).join(result, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))


def link_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding its number of near duplicates, their component, and whether it is the one to keep."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")
    return link_vectors(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
