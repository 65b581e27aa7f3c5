"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments.  Two codes at distance d agree in some segment up to
d / (number of segments) bits, so looking up all segment values within a radius finds every
code up to a known distance.  Each query widens its radius until its k-th best verified
distance is covered; then nothing closer can be missing.

Equal codes are searched once.  Distinct codes are spread over tasks, each with its own index;
queries come in blocks of bounded size, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearken.llm.stages import Steps

CODE_BITS = 64
#: Distinct query codes that workers hold at once, 8 bytes each.
QUERY_BLOCK = 250_000
#: Distinct codes that one task indexes.
INDEX_ROWS = 500_000


def sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The columns of ``vectors`` with ``code``: bit i is set where element i is above zero.

    Shorter vectors than 64 elements leave bits unset, a null vector has a null code.  A longer
    one is an error, as a code of its first elements would find wrong neighbours.
    """
    whole = F.when(F.size(column) > CODE_BITS, F.raise_error(F.format_string(
        f"a vector has %d elements, codes hold {CODE_BITS}", F.size(column)))).otherwise(F.col(column))
    bits = F.transform(whole, lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return vectors.withColumn("code", F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


@lru_cache(maxsize=64)
def flips(bits: int, radius: int) -> np.ndarray:
    """All numbers of ``bits`` bits with exactly ``radius`` of them set."""
    return np.array([sum(1 << i for i in chosen) for chosen in combinations(range(bits), radius)], dtype=np.int64)


class SegmentIndex:
    """Distinct codes by the values of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        # Segments about as wide as needed to tell the codes apart hold a code or so per value.
        self.bits = min((4, 8, 16), key=lambda b: abs(b - np.log2(max(2, len(codes)))))
        self.shifts = np.arange(0, CODE_BITS, self.bits, dtype=np.uint64)
        self.mask = np.uint64((1 << self.bits) - 1)
        values = [((codes >> shift) & self.mask).astype(np.int64) for shift in self.shifts]
        self.order = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(v, minlength=1 << self.bits))]) for v in values]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes not farther than the k-th nearest one."""
        seen = np.zeros(len(self.codes), bool)
        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(self.bits + 1):
            for segment, shift in enumerate(self.shifts):
                # Here all codes up to this distance have been found.
                covered = radius * len(self.shifts) + segment - 1
                if len(found) >= k and np.partition(distances, k - 1)[k - 1] <= covered:
                    break
                values = int((query >> shift) & self.mask) ^ flips(self.bits, radius)
                starts, ends = self.starts[segment][values], self.starts[segment][values + 1]
                filled = ends > starts
                if not filled.any():
                    continue
                sizes = (ends - starts)[filled]
                at = np.repeat(starts[filled] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
                new = self.order[segment][at + np.arange(len(at))]
                new = new[~seen[new]]
                seen[new] = True
                found = np.append(found, new)
                distances = np.append(distances, np.bitwise_count(self.codes[new] ^ query))
            else:
                continue
            break
        if len(found) > k:
            near = distances <= np.partition(distances, k - 1)[k - 1]
            found, distances = found[near], distances[near]
        return found, distances


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the ``k`` rows nearest to each query.

    Both tables have ``id`` and ``code``.  Distances are Hamming distances; the smaller id wins
    ties, and a row that is also a query finds itself.  Null codes are never found and find
    nothing.  With fewer than ``k`` rows, all of them are returned.
    """
    spark = rows.sparkSession
    steps = Steps(spark, "nearest-codes")
    # Of equal codes only the k smallest ids can be among the k nearest.
    place = F.row_number().over(Window.partitionBy("code", "part").orderBy("id"))
    first = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    ids = (rows.where("code is not null").select("code", "id").withColumn("part", F.xxhash64("id") % 1024)
           .withColumn("place", place).where(F.col("place") <= k)
           .withColumn("place", first).where(F.col("place") <= k).select("code", "id", "place"))
    ids = steps.write(ids, "ids")
    codes = ids.where("place = 1").select("code")
    asked = steps.write(queries.where("code is not null").select("code").distinct(), "asked")
    n_codes, n_asked = codes.count(), asked.count()
    parts, n_blocks = -(-n_codes // INDEX_ROWS), -(-n_asked // QUERY_BLOCK)

    found = None
    for block in range(n_blocks):
        held = asked.where(F.pmod(F.xxhash64("code"), F.lit(n_blocks)) == block).toArrow()["code"].to_numpy()
        shared = spark.sparkContext.broadcast(held.view(np.uint64))

        def searched(batches, shared=shared):
            own = [batch.column("code").to_numpy() for batch in batches]
            if own:
                index = SegmentIndex(np.concatenate(own).view(np.uint64))
                yield from best(index, shared.value, k)

        part = codes.repartition(max(1, parts), "code").mapInArrow(searched, "query long, code long, distance int")
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = spark.createDataFrame([], "query long, code long, distance int")
    # Each task returns its own nearest codes; ids are looked up for the nearest of all only.
    closest = F.rank().over(Window.partitionBy("query").orderBy("distance"))
    near = found.withColumn("closest", closest).where(F.col("closest") <= k).join(ids, "code")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    answers = near.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "distance")
    return queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(answers, "query").select(
        "query_id", "rank", "id", "distance")


def best(index: SegmentIndex, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The nearest codes of each query in one index."""
    for start in range(0, len(queries), 1000):
        block = queries[start:start + 1000]
        answers = [index.nearest(query, k) for query in block]
        sizes = [len(found) for found, _ in answers]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(block, sizes).view(np.int64)),
            pa.array(index.codes[np.concatenate([found for found, _ in answers])].view(np.int64)),
            pa.array(np.concatenate([d for _, d in answers]).astype(np.int32))], names=["query", "code", "distance"])


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 10, every: int = 20) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` by sign code, for each row whose id ``every`` divides."""
    codes = sign_codes(spark.read.parquet(f"{source_dir}/embeddings.parquet")).select(
        F.col("vec_id").alias("id"), "code")
    return nearest_codes(codes, codes.where(F.col("id") % every == 0), k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "distance")
