"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: toxic documents go, then lines that many
documents share, near-duplicates but for one of each group, and documents that hold benchmark
passages.  What is left is packed into sequences.

A stage takes a session, documents and the folder of the source tables.  All but the last
return documents with the same columns, whatever these are called.  Null and empty texts pass
every filter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.llm.benchmark_leaks import find_benchmark_leaks
from hearken.llm.near_duplicates import drop_near_duplicates
from hearken.llm.packing import pack_documents
from hearken.llm.shared_lines import drop_shared_lines
from hearken.llm.stages import Steps
from hearken.llm.toxicity import learn_toxicity, score_toxicity


def on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``step``, which sees all but id and text under private names.

    So no column of the documents is taken for a result of the step, or replaced by one.
    """
    private = {name: f"_own_{place}" for place, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    return step(docs.withColumnsRenamed(private)).select(
        *[F.col(private.get(name, name)).alias(name) for name in docs.columns])


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return on_texts(docs, lambda own: score_toxicity(own, model).where("score < 0.5"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that three or more share; ``n_chars`` follows the text."""
    kept = on_texts(docs, drop_shared_lines)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    return on_texts(docs, drop_near_duplicates)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return on_texts(docs, lambda own: find_benchmark_leaks(own, benchmark).where(F.size("leaks") == 0))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing and rereading each result."""
    steps, docs, last = Steps(spark, "corpus-pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        name = f"stage-{number}"
        docs = steps.write_alone(stage(spark, docs, sf_dir), name)
        if last:
            steps.drop(last)
        last = name
    return docs
