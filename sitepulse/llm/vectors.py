"""Near-duplicate embeddings: every pair above a cosine threshold, by cover trees.

Equal vectors are one node. Nodes are ordered by group and by the side of fixed random
planes they lie on, so that near ones tend to be neighbours, and cut into blocks of
bounded size; a hot group takes many blocks. Each block gets a cover tree: nested
levels of centres whose radii halve, every node within its centre's radius.

Two blocks that share a group meet in one task, unless their roots are too far apart.
Their trees are walked together from the top: a pair of centres is dropped when even
the nearest of their nodes must be further apart than the threshold allows. What is
left at the last level are the linked pairs, none missed. A task sends back how many
links each node has and a few links that connect the same nodes, not all pairs.

Angles between vectors without any structure are alike, and no covering radius tells
them apart: the work then grows with the square of a group's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.components import components
from sitepulse.llm.tables import broadcast_if_small, read, stored
from sitepulse.operators.students import number_rows

BLOCK_NODES = 2048
RADII = [math.pi / 2 ** level for level in range(1, 7)]  # of the levels below the roots
SLACK = 1e-6  # of angles, which are less exact than cosines
PLANES = 24
PAIRS = 1 << 20  # compared at once

BLOCK = ("block long, node array<long>, copies array<long>, family array<long>, vectors binary, tree binary, "
         "roots array<struct<family: long, root: array<double>, radius: double>>")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, without null or non-finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    return np.stack([np.asarray(v, np.float64) for v in column.to_pylist()])


def sides(vectors: np.ndarray) -> np.ndarray:
    """One bit for each of some fixed random planes, the first in the highest place."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], PLANES))
    return (vectors @ planes > 0) @ (1 << np.arange(PLANES)[::-1])


def with_sides(nodes: DataFrame) -> DataFrame:
    """The nodes with the planes' bits as ``side``."""
    def add(batches):
        for batch in batches:
            side = np.zeros(batch.num_rows, np.int64)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                of_size = np.flatnonzero(sizes == size)
                side[of_size] = sides(unit_rows(matrix(batch.column("vector").take(pa.array(of_size)))))
            yield batch.append_column("side", pa.array(side))

    schema = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInArrow(add, schema + ", side long")


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def cover_tree(vectors: np.ndarray, family: np.ndarray) -> np.ndarray:
    """Each node's centre at every level, one row a level: the roots, one for a family, come first.

    A centre stays one on all lower levels, where it covers what is within the
    level's radius of it and belongs to no earlier centre.
    """
    between = angles(vectors @ vectors.T)
    _, first, of = np.unique(family, return_index=True, return_inverse=True)
    levels = [first[of]]
    for radius in RADII:
        above, centre = levels[-1], np.full(len(vectors), -1)
        known = np.unique(above)
        for i in [*known.tolist(), *np.setdiff1d(np.arange(len(vectors)), known).tolist()]:
            if centre[i] < 0:
                centre[(centre < 0) & (above == above[i]) & (between[i] <= radius)] = i
        levels.append(centre)
    return np.array([*levels, np.arange(len(vectors))], np.int32)


def covering_radii(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """For each centre, the largest angle to a node that it covers."""
    radii = np.zeros(len(vectors))
    np.maximum.at(radii, centre, angles(np.einsum("ij,ij->i", vectors, vectors[centre])))
    radii[centre == np.arange(len(vectors))] += SLACK
    return radii


def build_block(key, table):
    """One row for a block: its nodes, their vectors and their tree."""
    vectors = unit_rows(matrix(table["vector"].combine_chunks()))
    names, family = np.unique(table["family"].to_numpy(), return_inverse=True)
    tree = cover_tree(vectors, family)
    radii = covering_radii(vectors, tree[0])
    roots = [{"family": int(name), "root": vectors[at].tolist(), "radius": float(radii[at])}
             for name, at in zip(names, tree[0][np.unique(family, return_index=True)[1]], strict=True)]
    row = {"block": key[0].as_py(), "node": table["node"].to_pylist(), "copies": table["copies"].to_pylist(),
           "family": table["family"].to_pylist(), "vectors": vectors.tobytes(), "tree": tree.tobytes(), "roots": roots}
    return pa.Table.from_pylist([row], schema=pa.schema([
        ("block", pa.int64()), ("node", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
        ("family", pa.list_(pa.int64())), ("vectors", pa.binary()), ("tree", pa.binary()),
        ("roots", pa.list_(pa.struct([("family", pa.int64()), ("root", pa.list_(pa.float64())),
                                      ("radius", pa.float64())])))]))


class Tree:
    """A block read back: unit vectors, and for each level its centres, their radii and their children."""

    def __init__(self, row: dict):
        self.node, self.copies, self.family = (np.array(row[c], np.int64) for c in ("node", "copies", "family"))
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.node), -1)
        self.centres = np.frombuffer(row["tree"], np.int32).reshape(-1, len(self.node))

    def children(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The centres of the next level, sorted by theirs on this one; where each one's begin, and how many they are."""
        below = np.unique(self.centres[level + 1])
        below = below[np.argsort(self.centres[level][below], kind="stable")]
        number = np.bincount(self.centres[level][below], minlength=len(self.node))
        return below, np.cumsum(number) - number, number


def cosines(one: Tree, other: Tree, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair, from one matrix product where the pairs fill enough of it."""
    rows, at_row = np.unique(a, return_inverse=True)
    columns, at_column = np.unique(b, return_inverse=True)
    if 8 * len(a) >= len(rows) * len(columns):
        return (one.vectors[rows] @ other.vectors[columns].T)[at_row, at_column]
    return np.einsum("ij,ij->i", one.vectors[a], other.vectors[b])


def linked_pairs(one: Tree, other: Tree, threshold: float):
    """All pairs of nodes of one family at or above the threshold, a part at a time."""
    roots, other_roots = np.unique(one.centres[0]), np.unique(other.centres[0])
    a, b = np.nonzero(one.family[roots][:, None] == other.family[other_roots])
    open_pairs = [(0, roots[a], other_roots[b])]
    limit, last = math.acos(threshold) + SLACK, len(one.centres) - 1
    radii = [[covering_radii(tree.vectors, centre) for centre in tree.centres] for tree in (one, other)]
    below = [[tree.children(level) for level in range(last)] for tree in (one, other)]
    while open_pairs:
        level, a, b = open_pairs.pop()
        cosine = cosines(one, other, a, b)
        if level == last:
            close = cosine >= threshold
            yield a[close], b[close]
            continue
        near = angles(cosine) <= limit + radii[0][level][a] + radii[1][level][b]
        a, b = a[near], b[near]
        (nodes, begin, number), (other_nodes, other_begin, other_number) = below[0][level], below[1][level]
        size = number[a] * other_number[b]
        parts = (np.cumsum(size) - size) // PAIRS
        for part in np.unique(parts):
            of = np.flatnonzero(parts == part)
            pair = np.repeat(of, size[of])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(size[of]) - size[of], size[of])
            open_pairs.append((level + 1, nodes[begin[a[pair]] + place // other_number[b[pair]]],
                               other_nodes[other_begin[b[pair]] + place % other_number[b[pair]]]))


def compare_blocks(threshold: float):
    """Links between the blocks of a table of one or two: each node's number of them, and one node it is connected to."""
    def compare(table):
        trees = [Tree(row) for row in table.select(["node", "copies", "family", "vectors", "tree"]).to_pylist()]
        one, other = trees[0], trees[-1]
        shift = len(one.node) if len(trees) == 2 else 0
        node = np.concatenate([tree.node for tree in trees])
        copies = np.concatenate([tree.copies for tree in trees])
        links, least = np.zeros(len(node), np.int64), np.arange(len(node))
        for a, b in linked_pairs(one, other, threshold):
            a, b = (a[a != b], b[a != b]) if shift == 0 else (a, b + shift)
            np.add.at(links, a, copies[b])
            if shift:
                np.add.at(links, b, copies[a])
            while (least[a] != least[b]).any():
                lower = np.minimum(least[a], least[b])
                for end in (a, b):
                    np.minimum.at(least, least[end], lower)
                while (least[least] != least).any():
                    least = least[least]
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "other": node[least[found]]})
    return compare


def block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """pair and block, a row for each block of every pair whose roots leave room for a link."""
    roots = blocks.select("block", F.inline("roots"))
    others = roots.select("family", *[F.col(c).alias(f"other_{c}") for c in ("block", "root", "radius")])
    cosine = F.aggregate(F.zip_with("root", "other_root", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    return (roots.join(others, "family").where("block <= other_block")
            .where(angle <= F.col("radius") + F.col("other_radius") + (math.acos(threshold) + SLACK))
            .select(F.struct("block", "other_block").alias("pair")).distinct()
            .select("pair", F.explode(F.array_distinct(F.array("pair.block", "pair.other_block"))).alias("block")))


def link_vectors(vectors: DataFrame, threshold: float, key: str = "vec_id", vector: str = "embedding",
                 group: str = "label") -> DataFrame:
    """Each row's key, n_links, component_id and whether it is kept as the first of its component.

    Two rows link if their groups are equal and not null, their vectors equally long,
    and the cosine is at least ``threshold``, which must be above 0. n_links counts the
    other rows linked directly; component_id is the least key that links reach, the
    row's own included. A vector that is null, empty or zero, or that holds a null or
    non-finite component, links with nothing. Repeated rows link with each other. An
    empty table gives no rows, and other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(vector).alias("vector"))
    node = F.when(usable(F.col("vector")) & F.col("group").isNotNull(), F.xxhash64("group", "vector"))
    nodes = stored(rows.withColumn("node", node).where("node is not null").groupBy("node")
                   .agg(F.first("vector").alias("vector"), F.first("group").alias("group"),
                        F.count("*").alias("copies"), F.min("key").alias("least"))
                   .withColumn("size", F.size("vector")).withColumn("family", F.xxhash64("group", "size")), "nodes")
    ordered = number_rows(with_sides(nodes.select("node", "vector", "copies", "size", "family")),
                          [F.col(c) for c in ("size", "family", "side", "node")])
    block = F.struct("size", F.floor((F.col("position") - 1) / BLOCK_NODES).alias("at"))
    blocks = stored(ordered.withColumn("block", F.xxhash64(block)).groupBy("block").applyInArrow(build_block, BLOCK),
                    "blocks")
    links = stored(block_pairs(blocks, threshold).join(blocks.drop("roots"), "block").groupBy("pair")
                   .applyInArrow(compare_blocks(threshold), "node long, links long, other long"), "vector-links")
    of_node = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = (nodes.select("node", "copies", "least")
              .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(of_node, "node", "left").where("copies > 1 or links > 0")
              .withColumn("component", F.coalesce("component", "node")))
    first = joined.groupBy("component").agg(F.min("least").alias("first"))
    linked = stored(joined.join(first, "component")
                    .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "first"), "linked")
    component = F.coalesce("first", "key")
    return (rows.select("key", node.alias("node")).join(broadcast_if_small(linked, F.lit(24)), "node", "left")
            .select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of all embeddings within their labels, at a cosine of 0.93."""
    return link_vectors(read(spark, folder, "embeddings"), threshold=0.93)
