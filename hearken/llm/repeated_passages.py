"""Removal of long passages that an earlier document already has, found by difference-cover anchors.

Only short runs of words that start at places of a difference cover are hashed.  Two equal
windows, wherever they lie in their documents, have such a run at the same distance from their
starts, so every repeated window holds an anchor that several documents share.  From these
anchors the search extends to the whole windows around them, which are compared by 128-bit
hashes.  Text without shared anchors, most of a corpus, takes no further part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from hearken.llm.even_joins import even_join
from hearken.llm.shingles import mix, run_hashes
from hearken.llm.stages import Steps

WINDOW = 50
#: For any two places there is a distance under PERIOD at which both meet the cover, modulo PERIOD.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
ROW = ["document", "version"]


def words_of(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_numbers(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _table(batch: pa.RecordBatch, found: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """``found`` has a list of equally long columns for each row of ``batch``, whose key is repeated beside them."""
    repeats = np.array([len(columns[0]) for columns in found], dtype=np.int64)
    keys = [pa.array(np.repeat(batch.column(name).to_numpy(), repeats)) for name in ROW]
    values = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays(keys + values, names=ROW + names)


def anchors(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the runs at places of the cover, with their places."""
    size = window - PERIOD + 1

    def found(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                runs = run_hashes(word_numbers(words if len(words) >= window else []), size)
                at = np.flatnonzero(np.isin(np.arange(len(runs)) % PERIOD, COVER))
                rows.append([runs[at].view(np.int64), at.astype(np.int32)])
            if rows:
                yield _table(batch, rows, ["anchor", "at"])

    return texts.mapInArrow(found, "document long, version long, anchor long, at int")


def windows(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of all windows around the anchors listed in ``places``, with their first words."""
    reach = PERIOD - 1

    def found(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                numbers, at = word_numbers(words_of(text.as_py())), places.values.to_numpy()
                last = len(numbers) - window
                edges = np.zeros(last + 2, dtype=np.int64)
                np.add.at(edges, np.maximum(at - reach, 0), 1)
                np.add.at(edges, np.minimum(at, last) + 1, -1)
                start = np.flatnonzero(np.cumsum(edges[:-1]))
                rows.append([run_hashes(n, window)[start].view(np.int64) for n in (numbers, mix(numbers))]
                            + [start.astype(np.int32)])
            if rows:
                yield _table(batch, rows, ["hash", "hash2", "start"])

    return texts.mapInArrow(found, "document long, version long, hash long, hash2 long, start int")


def shared(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs that start in several documents: the first of these, and the number ``n`` of places."""
    return (runs.groupBy(*keys).agg(F.min("document").alias("first"), F.max("document").alias("last"),
                                    F.count("document").alias("n"))
            .where("first < last").drop("last"))


def without_windows(rows: DataFrame, window: int) -> DataFrame:
    """``row`` of each row with the words that none of the windows at ``starts`` covers."""
    schema = (T.StructType().add("row", rows.schema["row"].dataType).add("kept", "string")
              .add("n_words", "long").add("n_removed", "long"))

    def kept(batches):
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = words_of(text.as_py())
                totals.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    first = starts.values.to_numpy()
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], names=["row", "kept", "n_words", "n_removed"])

    return rows.select("row", "text", "starts").mapInArrow(kept, schema)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also stand in a document with a smaller ``doc_id``.

    Returns the columns of ``docs`` with ``text`` replaced by the words left, joined by one space,
    and ``n_words`` (before) and ``n_removed``; input columns of these names are replaced.
    Windows are judged on the texts as given, so a passage stays in the first document that has
    it.  A null or empty text has no words and comes back empty.  Rows that repeat a ``doc_id``
    don't remove words from each other; a row without one keeps all its words and removes none.
    An empty table gives an empty one.  ``window`` must be at least the cover's period, 31.
    """
    if window < PERIOD:
        raise ValueError(f"windows need at least {PERIOD} words")
    steps = Steps(docs.sparkSession, "repeated-passages")
    key = [F.col("doc_id").cast("long").alias("document"), F.xxhash64("text").alias("version")]
    texts = docs.select(*key, "text").where("document is not null")

    runs = steps.write(anchors(texts, window), "anchors")
    common = steps.write_alone(shared(runs, ["anchor"]), "common")
    places = steps.write_alone(even_join(runs, common, ["anchor"]).groupBy(*ROW).agg(
        F.collect_list("at").alias("places")), "places")
    steps.drop("anchors")
    around = steps.write_alone(windows(texts.join(places, ROW), window), "windows")
    repeated = steps.write_alone(shared(around, ["hash", "hash2"]), "repeated")
    starts = steps.write_alone(even_join(around, repeated, ["hash", "hash2"]).where("document > first")
                               .groupBy(*ROW).agg(F.collect_list("start").alias("starts")), "starts")
    steps.drop("windows")

    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("row")
    done = without_windows(docs.select(*key, "text", others).join(starts, ROW, "left"), window)
    made = {"text": F.col("kept"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")}
    names = [*docs.columns, *(name for name in ("n_words", "n_removed") if name not in docs.columns)]
    return done.select(*[made.get(name, F.col("row")[name]).alias(name) for name in names])


def passage_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of ``documents`` before and after dropping repeated passages, and a hash of what is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return drop_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
