"""Packing of documents into training sequences by bulk-synchronous best fit.

Documents and the gaps of open sequences are sorted by size.  In each round the largest
documents left sweep over the gaps, and each takes its successor, the least free gap that
holds it; where several want one gap, rank decides and the next ones move on.  Then all gaps
are updated at once, and the next round begins.

Documents of one length are interchangeable, and so are sequences with one history.  A sweep
therefore works on runs: counts per length, of which there are at most as many as tokens in a
sequence, however many documents there are.  Spark counts the lengths, ranks the documents
within each length by a range sort and prefix sums, and hands every document its place.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearken.llm.encoding import in_chunks, worker_encoder
from hearken.llm.stages import Steps

SEQUENCE_TOKENS = 2048
#: A round places documents down to this part of the longest one left.
BAND = 2 / 3
PLACES = "length int, first_rank long, last_rank long, first_sequence long, offset int"


def sweep(lengths: dict[int, int], ranks: dict[int, int], gaps: list[tuple[int, int, int]],
          capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """One round: yield places and update ``lengths``, ``ranks`` and ``gaps`` in step.

    ``lengths`` counts the documents left per length, ``ranks`` those placed before, and
    ``gaps`` holds runs (gap, first sequence, number of sequences) in ascending order.
    """
    longest = max(lengths)
    free, filled = [], []
    for length in sorted((n for n in lengths if n >= longest * BAND), reverse=True):
        while gaps and gaps[-1][0] >= length:
            free.append(gaps.pop())
        while lengths[length] and free:
            gap, first, number = free.pop()
            taken = min(number, lengths[length])
            yield length, ranks[length], ranks[length] + taken - 1, first, capacity - gap
            if taken < number:
                free.append((gap, first + taken, number - taken))
            if gap > length:
                filled.append((gap - length, first, taken))
            lengths[length] -= taken
            ranks[length] += taken
        if not lengths[length]:
            del lengths[length]
    gaps += free + filled
    gaps.sort()


def places(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where documents go: length, first and last rank within it, first sequence, offset there.

    Sequences are opened for all tokens at first, later only for documents that fit no gap.
    """
    lengths, ranks = dict(counts), dict.fromkeys(counts, 0)
    gaps: list[tuple[int, int, int]] = []
    sequences, found = 0, []
    while lengths:
        widest = gaps[-1][0] if gaps else 0
        if max(lengths) > widest:
            homeless = sum(length * n for length, n in lengths.items() if length > widest or not sequences)
            number = math.ceil(homeless / capacity)
            gaps.append((capacity, sequences, number))
            sequences += number
        found += sweep(lengths, ranks, gaps, capacity)
    return found


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id``, cut where longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and ``ids_crc32`` of the
    ids as little-endian unsigned 32-bit integers.  A null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    size, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encoder = worker_encoder(shared.value)
        for batch in batches:
            encoded = (held + end for chunk in in_chunks(t.as_py() for t in batch.column("text"))
                       for held in encoder.encode(chunk))
            rows = [(doc, at // size, at // 4, len(held[at:at + size]) // 4, zlib.crc32(held[at:at + size]))
                    for doc, held in zip(batch.column("doc_id").to_pylist(), encoded, strict=True)
                    for at in range(0, len(held), size)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length int, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The columns of ``pieces`` with ``sequence_id`` and ``offset``; input columns of these names are replaced.

    ``pieces`` needs ``length``, from 1 to ``capacity``.  Every row gets its own place, repeated
    rows too; sequences are filled from 0 without gaps.
    """
    spark = pieces.sparkSession
    steps = Steps(spark, "packing")
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = [F.col("length"), *(F.col(c) for c in ("doc_id", "piece") if c in columns)]
    ranged = steps.write(
        pieces.select("length", F.struct(*columns).alias("row"), *[c for c in ("doc_id", "piece") if c in columns])
        .repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranged")
    # Ranges follow each other, so few lengths are in two of them: about one row per length and range.
    counted = ranged.groupBy("length", "range").count().orderBy("length", "range").collect()
    totals: dict[int, int] = {}
    before = []
    for row in counted:
        before.append((row["length"], row["range"], totals.get(row["length"], 0)))
        totals[row["length"]] = totals.get(row["length"], 0) + row["count"]
    before = spark.createDataFrame(before, "length int, range int, before long")
    where = spark.createDataFrame(places(totals, capacity), PLACES)
    within = Window.partitionBy("range", "length").orderBy(*order)
    ranked = (ranged.join(F.broadcast(before), ["range", "length"])
              .withColumn("rank", F.col("before") + F.row_number().over(within) - 1))
    own = (ranked["length"] == where["length"]) & ranked["rank"].between(where["first_rank"], where["last_rank"])
    return ranked.join(F.broadcast(where), own).select(
        "row.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode ``docs`` and pack them: one row per piece with its sequence and offset."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = Steps(docs.sparkSession, "token-pieces").write(
        token_pieces(docs, tokenizer_file, end_id, capacity), "pieces")
    return pack(pieces, capacity).withColumns({"length": F.col("length").cast("long")})


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
