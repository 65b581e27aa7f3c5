"""Benchmark passages inside training documents, found by greedy string tiling.

A document and a benchmark item that share a run of words are compared further: the longest
common passages that do not overlap are marked one after the other, found by running
Karp-Rabin matching.  The marked share of the item tells whether it leaked, whatever the order
of its parts in the document.

The benchmark is the small side.  It goes to all workers in blocks of bounded size, and
documents are read where they lie: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from hearken.llm.shingles import run_hashes, word_hashes

#: The least passage that counts, in words, and the part of an item that makes a leak.
LEAST_WORDS, COVERAGE = 5, 0.5
#: Characters of benchmark text that workers hold at once.
BLOCK_CHARS = 8_000_000
SIGNS = re.compile(r"[^\w\s]+|_+")
LEAK = StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType()),
                   StructField("tiles", ArrayType(StructType([
                       StructField("item_word", IntegerType()), StructField("doc_word", IntegerType()),
                       StructField("n_words", IntegerType())])))])


def words_of(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case without punctuation."""
    return word_hashes(SIGNS.sub(" ", (text or "").lower()))


def unmarked_runs(words: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the runs of ``size`` words in which no word is marked."""
    hashes = run_hashes(words, size)
    taken = np.concatenate([[0], np.cumsum(marked)])
    starts = np.flatnonzero(taken[size:] == taken[:-size]) if len(hashes) else np.zeros(0, int)
    return hashes[starts], starts


def tiles(item: np.ndarray, doc: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Common passages (start in item, start in doc, words) that overlap in neither, longest first.

    The search length starts high and is halved down to ``least``.  At each length, windows with
    equal hashes are extended as far as they go, and the longest are marked first.
    """
    in_item, in_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    found, size = [], max(least, min(len(item), len(doc)))
    while size >= least:
        hashes, starts = unmarked_runs(item, in_item, size)
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        in_text, places = unmarked_runs(doc, in_doc, size)
        first, last = np.searchsorted(hashes, in_text), np.searchsorted(hashes, in_text, "right")
        matches, reached = [], {}
        for k in np.flatnonzero(last > first):
            for a in starts[first[k]:last[k]].tolist():
                b = int(places[k])
                if reached.get(b - a, -1) >= b + size:
                    continue  # inside a match on the same diagonal
                n = size
                while (a + n < len(item) and b + n < len(doc) and item[a + n] == doc[b + n]
                       and not in_item[a + n] and not in_doc[b + n]):
                    n += 1
                reached[b - a] = b + n
                matches.append((-n, a, b))
        clipped = False
        for n, a, b in sorted(matches):
            if in_item[a:a - n].any() or in_doc[b:b - n].any():
                clipped = True  # what is left of it may still be long enough
                continue
            in_item[a:a - n] = in_doc[b:b - n] = True
            found.append((a, b, -n))
        if not clipped:
            size = max(least, size // 2) if size > least else 0
    return found


class Benchmark:
    """Items and an index of their runs of ``least`` words."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.least = least
        self.ids = [i for i, _ in items]
        self.words = [words_of(text) for _, text in items]
        runs = [run_hashes(w, least) for w in self.words]
        owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        starts = np.concatenate([np.arange(len(r)) for r in runs] or [np.zeros(0, int)])
        runs = np.concatenate(runs or [np.zeros(0, np.uint64)])
        order = np.argsort(runs, kind="stable")
        self.runs, self.owners, self.starts = runs[order], owners[order], starts[order]

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which at least ``coverage`` is tiled by passages of the text."""
        doc = words_of(text)
        seeds = np.unique(run_hashes(doc, self.least))
        first, last = np.searchsorted(self.runs, seeds), np.searchsorted(self.runs, seeds, "right")
        covered: dict[int, set[int]] = {}
        for k in np.flatnonzero(last > first):
            for owner, start in zip(self.owners[first[k]:last[k]], self.starts[first[k]:last[k]], strict=True):
                covered.setdefault(int(owner), set()).update(range(start, start + self.least))
        found = []
        for owner, words in sorted(covered.items()):
            item = self.words[owner]
            if len(words) < coverage * len(item):
                continue  # tiles lie within the seeds' words, so they cannot cover more
            passages = tiles(item, doc, self.least)
            share = sum(n for _, _, n in passages) / len(item)
            if share >= coverage:
                found.append({"item_id": self.ids[owner], "coverage": share, "tiles": [
                    {"item_word": a, "doc_word": b, "n_words": n} for a, b, n in passages]})
        return found


def blocks_of(benchmark: DataFrame, least: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters."""
    block, chars = [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield Benchmark(block, least)
            block, chars = [], 0
    if block:
        yield Benchmark(block, least)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                         least: int = LEAST_WORDS) -> DataFrame:
    """The columns of ``docs`` with ``leaks``, the benchmark items found in ``text``.

    ``benchmark`` has ``item_id`` and ``text``.  A leak names the item, the covered part of it and
    the common passages by word positions.  Items with fewer than ``least`` words are too common
    to prove anything and are never found; repeated items are each found.  Null and empty texts
    have no leaks.  An input column ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    rows = docs.select(*[c for c in docs.columns if c != "leaks"])
    schema = StructType([*rows.schema.fields, StructField("leaks", ArrayType(LEAK))])
    found = rows.withColumn("leaks", F.array().cast(ArrayType(LEAK)))
    for block in blocks_of(benchmark, least):
        shared = spark.sparkContext.broadcast(block)

        def searched(batches, shared=shared):
            for batch in batches:
                place = batch.schema.get_field_index("leaks")
                leaks = [before.as_py() + shared.value.leaks(text.as_py(), coverage)
                         for text, before in zip(batch.column("text"), batch.column(place), strict=True)]
                yield batch.set_column(place, batch.schema.field(place),
                                       pa.array(leaks, batch.schema.field(place).type))

        found = found.mapInArrow(searched, schema)
    return found


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document of ``documents`` that holds an item of ``benchmark``, with that item and its coverage."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
