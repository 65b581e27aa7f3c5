"""Compression of vectors to short codes: product quantisation by dual-tree Lloyd iterations.

Vectors are cut into parts, and each part is replaced by the nearest entry of its position's
codebook.  Parts are kept in k-d trees with cached counts and sums.  A second small tree holds
the codebook.  Both are descended together: distance bounds between two nodes rule out entries,
and once a single entry is left for a node, all its parts are assigned at once by their cached
sum.  Only leaves that stay uncertain compare their parts, in integers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearken.llm.even_joins import even_join
from hearken.llm.stages import Steps
from hearken.llm.trees import Tree, grow

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors whose trees are grown together, and parts in a leaf.
BLOCK, LEAF = 4096, 16
#: Scaled components stay below this size, so that squared distances fit 64 bits.
LARGEST = 2**28


class PartTree:
    """The parts of one position in a block of vectors: a tree with a count and a sum for each node."""

    def __init__(self, points: np.ndarray, tree: Tree, counts: list[np.ndarray], sums: list[np.ndarray]):
        self.points, self.tree, self.counts, self.sums = points, tree, counts, sums

    @classmethod
    def of(cls, points: np.ndarray) -> PartTree:
        tree = grow(points, LEAF)
        own = tree.leaves() < len(points)
        held = points[np.minimum(tree.leaves(), len(points) - 1)] * own[:, :, None]
        counts, sums = [own.sum(axis=1)], [held.sum(axis=1)]
        for _ in range(tree.depth):
            counts.insert(0, counts[0].reshape(-1, 2).sum(axis=1))
            sums.insert(0, sums[0].reshape(len(counts[0]), 2, -1).sum(axis=1))
        return cls(points, tree, counts, sums)

    def pack(self) -> bytes:
        """All but the points, as 64-bit integers."""
        tree = self.tree
        return np.concatenate([a.ravel() for a in (tree.order, *tree.low, *tree.high, *self.counts, *self.sums)]
                              ).astype("<i8").tobytes()

    @classmethod
    def unpack(cls, points: np.ndarray, packed: bytes) -> PartTree:
        depth = max(0, int(np.ceil(np.log2(len(points) / LEAF))))
        size, width = -(-len(points) // 2 ** depth) << depth, points.shape[1]
        numbers, levels = np.frombuffer(packed, "<i8"), [2 ** i for i in range(depth + 1)]
        lengths = [size, *(n * width for n in levels * 2), *levels, *(n * width for n in levels)]
        held = np.split(numbers, np.cumsum(lengths)[:-1])
        low, high, counts, sums = (held[1 + i * len(levels):1 + (i + 1) * len(levels)] for i in range(4))
        by_node = lambda level: [a.reshape(-1, width) for a in level]
        return cls(points, Tree(held[0], by_node(low), by_node(high)), counts, by_node(sums))

    def nearest(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Descend this tree and one over ``entries`` together.

        Yields a level, nodes on it and the entry that is nearest to all their points.  What is
        left comes last, with level -1: rows of points and the nearest entry of each.  Of
        equally near entries the first counts.
        """
        book, level, fine = grow(entries, 1), 0, 0
        nodes, alive = np.zeros(1, dtype=np.int64), np.ones((1, 1), dtype=bool)
        while True:
            low, high = self.tree.low[level][nodes][:, None], self.tree.high[level][nodes][:, None]
            near = np.maximum(np.maximum(book.low[fine] - high, low - book.high[fine]), 0)
            far = np.maximum(high - book.low[fine], book.high[fine] - low)
            bound = np.where(alive, (far * far).sum(axis=2), np.iinfo(np.int64).max).min(axis=1)
            alive &= (near * near).sum(axis=2) <= bound[:, None]
            if fine == book.depth:
                sure = alive.sum(axis=1) == 1
                yield level, nodes[sure], np.minimum(book.order[alive[sure].argmax(axis=1)], len(entries) - 1)
                nodes, alive = nodes[~sure], alive[~sure]
                if level == self.tree.depth:
                    break
            else:
                alive, fine = np.repeat(alive, 2, axis=1), fine + 1
            if level < self.tree.depth:
                nodes, alive, level = (2 * nodes[:, None] + [0, 1]).ravel(), np.repeat(alive, 2, axis=0), level + 1
        rows = self.tree.leaves()[nodes].ravel()
        rows = rows[rows < len(self.points)]
        yield -1, rows, distances(self.points[rows], entries).argmin(axis=1)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
        for level, members, entry in self.nearest(entries):
            np.add.at(counts, entry, 1 if level < 0 else self.counts[level][members])
            np.add.at(sums, entry, self.points[members] if level < 0 else self.sums[level][members])
        return counts, sums

    def codes(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of each point."""
        codes = np.zeros(len(self.tree.order), dtype=np.int64)
        for level, members, entry in self.nearest(entries):
            rows = members[:, None] if level < 0 else self.tree.order.reshape(2 ** level, -1)[members]
            codes[rows] = entry[:, None]
        return codes[:len(self.points)]


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def scaled(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors of ``width`` components as rows of integers, rounded down."""
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(numbers) and np.abs(numbers).max() >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST / scale}")
    return numbers.astype(np.int64).reshape(-1, width)


def planted(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Blocks of vectors: their ``rows``, scaled ``values`` and a tree for each part position."""
    def blocks(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                values = scaled(block.column("vector"), width, scale)
                trees = [PartTree.of(points).pack() for points in np.split(values, parts, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, block.num_rows], block.column("row")),
                     pa.array([values.astype("<i4").tobytes()]), pa.array([trees])], names=["rows", "values", "trees"])

    return vectors.mapInArrow(blocks, T.StructType().add("rows", T.ArrayType(vectors.schema["row"].dataType))
                              .add("values", "binary").add("trees", T.ArrayType(T.BinaryType())))


def part_trees(values: bytes, trees: list[bytes], width: int) -> list[PartTree]:
    points = np.frombuffer(values, "<i4").astype(np.int64).reshape(-1, width)
    return [PartTree.unpack(p, tree) for p, tree in zip(np.split(points, len(trees), axis=1), trees, strict=True)]


def improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean, rounded down, of the parts nearest to it; unused ones stay."""
    width = books.shape[0] * books.shape[2]

    def totals(batches):
        counts, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
        for batch in batches:
            for values, trees in zip(batch.column("values"), batch.column("trees"), strict=True):
                for part, tree in enumerate(part_trees(values.as_py(), trees.as_py(), width)):
                    own_counts, own_sums = tree.totals(books[part])
                    counts[part] += own_counts
                    sums[part] += own_sums
        used = np.argwhere(counts)
        part, entry = used.T
        place = np.arange(books.shape[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(column, len(place))) for column in (part, entry)]
            + [pa.array(np.tile(place, len(used))), pa.array(np.repeat(counts[part, entry], len(place))),
               pa.array(sums[part, entry].ravel())], names=["part", "entry", "place", "n", "total"])

    # As many rows as the codebooks have components.
    summed = (blocks.select("values", "trees")
              .mapInArrow(totals, "part long, entry long, place long, n long, total long")
              .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    books = books.copy()
    for row in summed:
        books[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return books


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``row``, ``code`` and ``error`` of every vector."""
    width = books.shape[0] * books.shape[2]

    def found(batches):
        for batch in batches:
            for rows, values, trees in zip(*(batch.column(c) for c in ("rows", "values", "trees")), strict=True):
                codes, errors = [], 0
                for book, tree in zip(books, part_trees(values.as_py(), trees.as_py(), width), strict=True):
                    codes.append(tree.codes(book))
                    errors = errors + ((tree.points - book[codes[-1]]) ** 2).sum(axis=1)
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                size = 2 * len(books)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
                     pa.array(errors, pa.int64())], names=["row", "code", "error"])

    return blocks.mapInArrow(found, T.StructType().add("row", blocks.schema["rows"].dataType.elementType)
                             .add("code", "string").add("error", "long"))


def compress_vectors(table: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) of integers that they refer to.

    Components are multiplied by ``scale`` and rounded down.  Codebooks start with the parts of
    the ``entries`` smallest ids.  The codes keep the columns of ``table`` except ``vector``, with
    ``code`` (two hex digits for each part) and ``error`` (squared distance to the entries); input
    columns of these names are replaced.

    Rows drop whose vector is null, empty or holds null or non-finite components, or differs in
    length from the vector with the smallest id.  Rows that repeat an id are separate vectors,
    and null ids come last.  A table without vectors gives no codes and empty codebooks.
    Components of 65,536 or more, at the usual scale, are refused with an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("codes have two hex digits for each part: at most 256 entries")
    infinity = F.lit(float("inf"))
    own = F.col(vector)
    sound = own.isNotNull() & (F.size(own) > 0) & F.forall(own, lambda x: x.isNotNull() & (x < infinity) & (x > -infinity))
    kept = table.where(sound).select(F.struct(*[c for c in table.columns if c != vector]).alias("row"),
                                     F.col(vector_id).alias("id"), own.cast("array<double>").alias("vector"))
    by_id = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = kept.orderBy(*by_id).select(F.size("vector").alias("length")).first()
    width = first["length"] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == width)
    firsts = [row["vector"] for row in kept.orderBy(*by_id).limit(entries).select("vector").collect()]
    start = scaled(pa.array(firsts, pa.list_(pa.float64())), width, scale).reshape(-1, parts, width // parts)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))

    blocks = Steps(table.sparkSession, "vector-codes").write(planted(kept.select("row", "vector"), width, parts, scale), "blocks")
    for _ in range(rounds if firsts else 0):
        books = improved(blocks, books)
    made = {"code": F.col("code"), "error": F.col("error")}
    names = [*(c for c in table.columns if c != vector), *(c for c in made if c not in table.columns)]
    return coded(blocks, books).select(*[made.get(c, F.col("row")[c]).alias(c) for c in names]), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the table ``embeddings``, each with its error and that of all vectors with its label."""
    codes, books = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    # Null labels form a group too.
    own = [F.col("label").isNull().alias("unlabelled"), F.coalesce("label", F.lit(0)).alias("known")]
    codes = Steps(spark, "embedding-codes").write(codes.select("vec_id", "code", "error", *own), "codes")
    errors = codes.groupBy("unlabelled", "known").agg(F.sum("error").alias("label_error"), F.count("error").alias("n"))
    return even_join(codes, errors, ["unlabelled", "known"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
