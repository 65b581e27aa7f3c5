"""Documents as flat token-id files for memory-mapped training input.

A folder holds, for each range of document ids, three flat little-endian files:

* ``NAME.ids``: the ids of all its documents one after the other, as unsigned 16-bit
  integers where the vocabulary allows, else 32-bit ones;
* ``NAME.offsets``: unsigned 64-bit, the end of each document within ``NAME.ids``;
* ``NAME.docs``: signed 64-bit document ids (the least integer stands for null).

The table ``index`` lists the files in document order with ``base``, the number of
ids before each file: a prefix sum over the files' totals.
"""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearken.llm.encoding import in_chunks, worker_encoder
from hearken.llm.stages import Steps

NO_ID = -2**63
INDEX_SCHEMA = "part int, name string, width int, n_docs long, n_ids long"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, end it with ``end_id`` and write the folder described above.

    Documents are written in ascending order of ``doc_id``, nulls first, repeated ids in
    order of their texts.  A null or empty text becomes its end id alone.  Other columns
    are ignored.  A task's files carry a name of its own attempt, and the index lists only
    those of finished tasks, so repeated and speculative tasks do no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    vocabulary = json.loads(spec)
    largest = max([end_id, *vocabulary["model"]["vocab"].values(),
                   *(t["id"] for t in vocabulary["added_tokens"])])
    width = 2 if largest < 2**16 else 4
    shared = spark.sparkContext.broadcast(spec)

    def write(batches):
        encoder, name = worker_encoder(shared.value), uuid.uuid4().hex
        end = np.array([end_id], "<u4").tobytes()
        n_docs = n_ids = 0
        for batch in batches:
            if not n_docs:
                where, path = _place(folder)
                where.create_dir(path, recursive=True)
                ids, offsets, names = (where.open_output_stream(f"{path}/{name}.{kind}")
                                       for kind in ("ids", "offsets", "docs"))
            for chunk in in_chunks(t.as_py() for t in batch.column("text")):
                encoded = [held + end for held in encoder.encode(chunk)]
                ids.write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}").tobytes())
                ends = n_ids + np.cumsum([len(held) // 4 for held in encoded])
                offsets.write(ends.astype("<u8").tobytes())
                n_ids = int(ends[-1])
            names.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            n_docs += len(batch)
        if n_docs:
            for file in (ids, offsets, names):
                file.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "name": name, "width": width,
                  "n_docs": n_docs, "n_ids": n_ids}],
                schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()),
                                  ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    files = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, INDEX_SCHEMA))
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/files")
     .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    ``ids`` holds little-endian unsigned 32-bit integers.  The files are memory-mapped
    where the folder is on a mounted file system.
    """
    index = spark.read.parquet(f"{folder}/index")

    def mapped(where: fs.FileSystem, path: str, kind: str) -> np.ndarray:
        if isinstance(where, fs.LocalFileSystem):
            return np.memmap(path, dtype=kind, mode="r")
        with where.open_input_file(path) as file:
            return np.frombuffer(file.read(), dtype=kind)

    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                where, path = _place(folder)
                ids = mapped(where, f"{path}/{file['name']}.ids", f"<u{file['width']}")
                ends = mapped(where, f"{path}/{file['name']}.offsets", "<u8").astype("int64")
                names = mapped(where, f"{path}/{file['name']}.docs", "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                for a in range(0, len(ends), 1000):
                    b = min(a + 1000, len(ends))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names[a:b], mask=names[a:b] == NO_ID),
                        pa.array(starts[a:b] + file["base"]), pa.array(ends[a:b] - starts[a:b]),
                        pa.array([ids[s:e].astype("<u4").tobytes()
                                  for s, e in zip(starts[a:b], ends[a:b], strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return (index.repartition(spark.sparkContext.defaultParallelism * 4, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_digest(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None,
                      end_id: int = 2) -> DataFrame:
    """Write the table ``documents`` as token files, read them back and sum up each document.

    Returns ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as read back.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = Steps(spark, "token-files").folder("documents")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), folder,
                      tokenizer_file, end_id)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
