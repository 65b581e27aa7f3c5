"""Toxic documents and the sentences at fault, learnt from document labels alone.

Multiple-instance learning: every sentence gets a probability from the words in it, and a
document is toxic unless all its sentences are clean (noisy-or).  Some documents are toxic for
no known word.  That chance counts once for each document, and only sentences above it add to
the score, each once, so a long clean text scores like a short one.  The model is fitted to document
labels, yet its parts score sentences, so it also shows where the offence lies.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: The model is fitted to at most so many labelled documents with so many characters in all.
#: Half of them may be toxic, however rare toxic documents are.
SAMPLE_DOCS, SAMPLE_CHARS = 12_000, 40_000_000
#: Words used: in so many sampled documents at least, with toxic and clean shares so many deviations apart.
LEAST_DOCS, DEVIATIONS = 3, 4.0
STEPS, RATE, DECAY = 400, 0.1, 1e-5

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                   StructField("score", DoubleType())])


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words."""
    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence; an empty text is one empty sentence."""
        known, found = self.weights, []
        for sentence in SENTENCE.finditer(text):
            words = known.keys() & WORD.findall(sentence[0].lower())
            odds = self.bias + sum(known[w] for w in words) if words else self.bias
            found.append((sentence.start(), sentence.end(), 1 / (1 + np.exp(-odds)) if words else self.clean))
        return found or [(0, 0, self.clean)]

    def score(self, text: str, found: list[tuple[int, int, float]]) -> float:
        """Probability that a text with these ``sentences`` is toxic.  A sentence that repeats counts once."""
        leak, different = np.log1p(-self.clean), {text[a:b].strip(): p for a, b, p in found}
        above = np.log1p([-min(p, 1 - 1e-12) for p in different.values()]) - leak
        return float(-np.expm1(leak + np.minimum(above, 0).sum()))

    @property
    def clean(self) -> float:
        return float(1 / (1 + np.exp(-self.bias)))


def fit(texts: list[str], toxic: list[int], toxic_share: float | None = None) -> SentenceModel:
    """Fit a noisy-or over sentences to document labels by gradient descent.

    ``toxic_share`` is the share of toxic documents where these were drawn from, if it is
    another one than among them.
    """
    labels = np.array(toxic, dtype=float)
    positives = labels.sum()
    if not 0 < positives < len(labels):
        rate = (positives + 0.5) / (len(labels) + 1)
        return SentenceModel(float(np.log(rate / (1 - rate))))
    seen, seen_toxic = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = set(WORD.findall(text.lower()))
        seen.update(words)
        if label:
            seen_toxic.update(words)
    share = positives / len(labels)
    apart = lambda w: abs(seen_toxic[w] - seen[w] * share) / np.sqrt(seen[w] * share * (1 - share))
    words = sorted(w for w, n in seen.items() if n >= LEAST_DOCS and apart(w) >= DEVIATIONS)
    place = {w: i for i, w in enumerate(words)}

    # Sentences without any of these words add nothing.
    owner, rows, columns = [], [], []
    for doc, text in enumerate(texts):
        for sentence in dict.fromkeys(map(str.strip, SENTENCE.findall(text.lower()))):
            found = [place[w] for w in place.keys() & WORD.findall(sentence)]
            if found:
                rows += [len(owner)] * len(found)
                columns += found
                owner.append(doc)
    owner, rows, columns = (np.array(x, dtype=int) for x in (owner, rows, columns))
    weight = np.ones(len(texts))
    if toxic_share:
        weight = np.where(labels > 0, toxic_share / share, (1 - toxic_share) / (1 - share))
    parameters = np.zeros(len(words) + 1)
    parameters[-1] = -5.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        odds = parameters[-1] + np.bincount(rows, parameters[columns], len(owner))
        p, p_plain = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-parameters[-1]))
        above, leak = odds >= parameters[-1], np.logaddexp(0, parameters[-1])
        # log of the probability that nothing is toxic; log(1 - p) = -log(1 + exp(odds))
        none = -np.bincount(owner, above * (np.logaddexp(0, odds) - leak), len(texts)) - leak
        none = np.minimum(none, -1e-9)
        slope = np.where(labels > 0, np.exp(none) / -np.expm1(none), -1.0) * weight
        by_sentence = slope[owner] * above
        gradient = np.append(np.bincount(columns, (by_sentence * p)[rows], len(words)),
                             (by_sentence * (p - p_plain)).sum() + slope.sum() * p_plain) / len(texts)
        gradient[:-1] -= DECAY * parameters[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(parameters[-1]), dict(zip(words, parameters[:-1].tolist(), strict=True)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a hash of the id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                   sample_chars: int = SAMPLE_CHARS) -> SentenceModel:
    """Fit a model to a bounded sample of labelled documents, chosen by a hash of their ids."""
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
             .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
             .join(docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars")), "doc_id"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = []
    for toxic in counts:
        chars = 0
        fitting = known.where((F.col("toxic") == toxic) & (F.col("chars") <= sample_chars // 2))
        for row in fitting.orderBy(*order).limit(sample_docs // 2).collect():
            # A text too long for what is left is passed over; later ones may still fit.
            if chars + row["chars"] <= sample_chars // 2:
                chars += row["chars"]
                chosen.append((row["doc_id"], toxic))
    sample = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(*order).collect()
    return fit([row["text"] or "" for row in rows], [row["toxic"] for row in rows],
               counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The columns of ``docs`` with ``score`` and ``offending``; input columns of these names are replaced.

    ``score`` is the probability that the whole text is toxic, ``offending`` the start, end
    and score of each sentence that is more likely toxic than not.  A null text is scored
    like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*[c for c in docs.columns if c not in ("score", "offending")])
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scored(batches):
        model = shared.value
        for batch in batches:
            scores, offending = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = model.sentences(text)
                scores.append(model.score(text, found))
                offending.append([{"start": a, "end": b, "score": p} for a, b, p in found if p >= 0.5])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(offending, spans)],
                names=[*batch.schema.names, "score", "offending"])

    return rows.mapInArrow(scored, StructType([
        *rows.schema.fields, StructField("score", DoubleType()), StructField("offending", ArrayType(SPAN))]))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
