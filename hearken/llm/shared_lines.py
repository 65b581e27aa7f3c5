"""Removal of lines that many documents share, such as licence or menu lines.

Normalised lines are exploded and hashed, distinct documents are counted per hash, and
the positions of lines over the threshold go back to their documents, whose other lines
are joined again in order.  Whole texts are shuffled once, lines only as 128-bit hashes, and
those of very frequent lines not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.llm.even_joins import even_join
from hearken.llm.stages import Steps

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Drop shared lines from every document but the one with the largest ``doc_id``.

    A line is shared if its key has ``least_chars`` characters or more and occurs in
    ``least_docs`` documents or more.  Returns the columns of ``docs`` with ``text``
    replaced, ``n_lines`` (before dropping) and ``n_dropped``; an input column of either
    name is replaced.  A null or empty text is one empty line and comes back empty.  Rows
    that repeat a ``doc_id`` count as one document; a null id counts as the smallest one.
    """
    steps = Steps(docs.sparkSession, "shared-lines")
    text = F.coalesce("text", F.lit(""))
    # Rows that repeat an id are told apart by their text.
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    row_key = [document.alias("document"), F.xxhash64(text).alias("version")]
    key = line_key(F.col("line"))
    lines = steps.write(
        docs.select(*row_key, F.posexplode(F.split(text, "\n")).alias("position", "line"))
        .select("document", "version", "position", key.alias("key"))
        .where(F.char_length("key") >= least_chars)
        .select("document", "version", "position", F.xxhash64("key").alias("hash"),
                F.xxhash64(F.lit(1), "key").alias("hash2")), "lines")
    shared = steps.write(
        lines.groupBy("hash", "hash2", "document").agg(F.count("position").alias("n"))
        .groupBy("hash", "hash2").agg(F.count("n").alias("n_docs"), F.sum("n").alias("n"), F.max("document").alias("keeper"))
        .where(F.col("n_docs") >= least_docs), "shared")
    dropped = (even_join(lines, shared, ["hash", "hash2"]).where("document != keeper")
               .groupBy("document", "version").agg(F.collect_set("position").alias("dropped")))

    # Bound as a lambda variable, the split text is made once per document.
    all_lines = F.split(F.col("whole"), "\n")
    kept = F.transform(F.array(all_lines), lambda own: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("dropped")),
        lambda position: F.get(own, position)), "\n"))[0]
    made = {"text": F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(kept),
            "n_lines": F.size(all_lines).cast("long"),
            "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")}
    rows = docs.select(F.struct("*").alias("row"), text.alias("whole"), *row_key)
    names = [*docs.columns, *(name for name in ("n_lines", "n_dropped") if name not in docs.columns)]
    return rows.join(dropped, ["document", "version"], "left").select(
        *[made.get(name, F.col("row")[name]).alias(name) for name in names])


def shared_line_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and after dropping shared ones from ``documents``, and a hash of what is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return drop_shared_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
