"""Token counts of whole texts by a two-tier lookup on the map side.

The first tier is a compact table of the corpus' most frequent pieces (words with
the punctuation next to them) and their token counts, broadcast to all workers.
Frequencies come from mergeable frequent-item sketches over every document.  The
second tier is each worker's own cache: a piece missing from the table is encoded
once by the tokenizer and remembered.  No piece is ever shuffled.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.llm.encoding import PieceEncoder, in_chunks, worker_encoder

#: Pieces in the broadcast table, a few MB, and items each sketch follows.
FREQUENT_PIECES = 20_000
SKETCH_ITEMS = 65_536
#: Sketches merged into one.
SKETCHES_MERGED = 64


def frequent_pieces(docs: DataFrame, how_many: int = FREQUENT_PIECES,
                    tracked: int = SKETCH_ITEMS) -> list[str]:
    """The most frequent space-separated pieces of all texts, by sketches of bounded size.

    Every task sketches its own rows; sketches are merged a few at a time until one is left.
    """
    words = (docs.select(F.explode(F.split("text", " ")).alias("piece"))
             .where("piece != ''").withColumn("task", F.spark_partition_id()))
    group = lambda column: (F.col(column) / SKETCHES_MERGED).cast("int").alias("part")
    merged = F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
    sketches = words.groupBy(group("task")).agg(F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("sketch"))
    left = docs.rdd.getNumPartitions() / SKETCHES_MERGED
    while left > SKETCHES_MERGED:
        sketches = sketches.groupBy(group("part")).agg(merged)
        left /= SKETCHES_MERGED
    found = sketches.groupBy(F.lit(1)).agg(merged).select(F.expr(f"approx_top_k_estimate(sketch, {how_many})").alias("top")).first()
    return [row["item"] for row in (found["top"] if found else ())]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Counts equal
    those of the ``tokenizers`` library for the whole text without added begin or end
    tokens.  A null or empty text has 0 bytes and 0 tokens; null and repeated ids keep
    their rows; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    frequent = frequent_pieces(docs)
    counts = PieceEncoder(spec).count([" " + piece for piece in frequent])
    shared = spark.sparkContext.broadcast((spec, dict(zip(frequent, counts, strict=True))))

    def counted(batches):
        spec, known = shared.value
        encoder = worker_encoder(spec, counts_only=True)
        encoder.know(known)
        for batch in batches:
            texts = batch.column("text")
            n_tokens = [n for chunk in in_chunks(t.as_py() for t in texts) for n in encoder.count(chunk)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str,
                          tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of the table ``documents``, and which documents exceed ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > limit)
