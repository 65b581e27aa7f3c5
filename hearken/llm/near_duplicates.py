"""Near-duplicate documents by circulant MinHash, with exact Jaccard similarity.

Two permutations give all coordinates of a signature: the first scatters the shingles, the
second, shifted by one place per coordinate, ranks them.  Bands of coordinates put similar
texts into common buckets.  Texts with equal shingle sets are one class and stand there once.

A bucket is not expanded into pairs: its members are compared with one of them, and the links
found join texts into components.  Texts still apart from others of their bucket are compared
wherever their rarest shingles don't rule out enough similarity.  So every two texts of a bucket
end in one component, were compared on full sets, or cannot be similar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearken.llm.few_keys import split_by_keys, without_keys
from hearken.llm.shingles import BASE, mix, shingle_set
from hearken.llm.stages import Steps

WORDS, SIMILARITY = 5, 75  # per cent
#: Two texts at the least similarity share no bucket with a probability of (1 - 0.75**6)**50, one in 18,000.
BANDS, ROWS = 50, 6
#: Numbers that shingles are counted under to tell rare from common ones.
SLOTS = 1 << 20
#: Signature cells computed at once.
CELLS = 1 << 17


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: least rank of any shingle under ``size`` shifts of one permutation.

    Both permutations act on 32-bit numbers: multiplications by odd numbers and xor-shifts.
    """
    places = (shingles >> np.uint64(32)).astype(np.uint32)  # scattered evenly by their hash
    places = (places ^ (places >> np.uint32(16))) * np.uint32(0x7FEB352D)
    least = np.full(size, 2**32 - 1, dtype=np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    for start in range(0, len(places), max(1, CELLS // size)):
        ranks = places[None, start:start + max(1, CELLS // size)] + shifts
        ranks *= np.uint32(0x846CA68B)
        ranks ^= ranks >> np.uint32(15)
        ranks *= np.uint32(0xC2B2AE35)
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def band_keys(signed: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of a signature; equal keys in different bands don't meet."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in signed.reshape(bands, -1).T:
        keys = mix(keys * BASE + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int = WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id``, size and digest of the shingle set, and band keys of each document."""
    def signed(batches):
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(set_digest(shingles))
                keys.append(band_keys(signature(shingles, bands * rows), bands) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, keys array<long>")


def set_digest(shingles: np.ndarray) -> bytes | None:
    """Equal for equal sets; an empty set has none."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those ``pairs`` (a, b) of ``classes`` whose full shingle sets are similar enough.

    Rows of one text ``a`` arrive together, so it is cut into shingles once per task.  Texts
    are found by ``doc_id``; where several have the same one, the digest tells which is meant.
    """
    def confirmed(batches):
        last, own = None, None
        for batch in batches:
            keep = []
            columns = (batch.column(c) for c in ("a", "text_a", "digest_a", "text_b", "digest_b"))
            for a, text_a, digest_a, text_b, digest_b in zip(*columns, strict=True):
                if a != last:
                    last, own = a, shingle_set(text_a.as_py(), words)
                    if set_digest(own) != digest_a.as_py():
                        last = None
                other = shingle_set(text_b.as_py(), words)
                if last is None or set_digest(other) != digest_b.as_py():
                    keep.append(False)
                    continue
                common = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * common >= similarity * (len(own) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for name in ("b", "a"):
        named = classes.select(*[F.col(c).alias(n) for c, n in (
            ("id", name), ("doc_id", f"doc_{name}"), ("digest", f"digest_{name}"))])
        side = texts.select(F.col("doc_id").alias(f"doc_{name}"), F.col("text").alias(f"text_{name}"))
        pairs = pairs.join(named, name).join(side, f"doc_{name}")
    return pairs.select("a", "b", "text_a", "digest_a", "text_b", "digest_b").mapInArrow(confirmed, "a long, b long")


def rare_shingles(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The rarest shingles of each class: ``id``, ``shingle``, its ``place`` from 0 and the set's ``size``.

    All texts order their shingles alike, by how many fall on the same slot.  Two texts that are
    similar enough have one of the listed shingles in common.  Shingles alone on their slot are
    in one text only; they take a place but are left out.  Texts with another digest than their
    class, found by a repeated ``doc_id``, list nothing.
    """
    slots = lambda shingles: (shingles % np.uint64(SLOTS)).astype(np.int64)

    def counted(batches):
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, slots(shingle_set(text.as_py(), words)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    table = texts.mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(SLOTS, dtype=np.int64)
    totals[table["slot"].to_numpy()] = table["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(totals)

    def listed(batches):
        for batch in batches:
            found, places, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for text, digest in zip(batch.column("text"), batch.column("digest"), strict=True):
                shingles = shingle_set(text.as_py(), words)
                if set_digest(shingles) != digest.as_py():
                    shingles = shingles[:0]
                counts = shared.value[slots(shingles)]
                first = np.lexsort((shingles, counts))[:(100 - similarity) * len(shingles) // 100 + 1]
                places.append(np.flatnonzero(counts[first] > 1))
                found.append(shingles[first[places[-1]]])
                sizes.append(len(shingles))
            repeats = [len(p) for p in places[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("id").to_numpy(), repeats)),
                 pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(places)),
                 pa.array(np.repeat(np.array(sizes, dtype=np.int64), repeats))],
                names=["id", "shingle", "place", "size"])

    return texts.select("id", "text", "digest").mapInArrow(listed, "id long, shingle long, place long, size long")


def possible_pairs(rare: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) from different components that may be similar, by their ``rare_shingles``.

    Texts have no more shingles in common than either has from the first common one on.  In the
    smaller set this one comes early, so that only few of its rare shingles are looked up.
    """
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("id", "place", "size", "component")]
    early = rare.where((100 + similarity) * (F.col("size") - F.col("place")) >= 2 * similarity * F.col("size"))
    common = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    a, b = early.select(F.col("shingle").alias("of_a"), *side("a")), rare.select("shingle", *side("b"))
    return a.join(b, (F.col("of_a") == F.col("shingle")) & (F.col("component_a") != F.col("component_b"))
                  & (F.struct("size_a", "id_a") < F.struct("size_b", "id_b"))
                  & ((100 + similarity) * common >= similarity * (F.col("size_a") + F.col("size_b")))
                  ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def join_components(steps: Steps, labels: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Give all texts that ``links`` (a, b) connect, directly or not, their least label.

    ``labels`` has ``id`` and ``component``.  Each round hooks every component to its least
    neighbour, follows the hooks to their ends and contracts the links; few rounds suffice.
    """
    for turn in range(1000):
        ends = links
        for end in ("a", "b"):
            ends = (ends.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")), end))
        hooks = (ends.where("of_a != of_b")
                 .select(F.greatest("of_a", "of_b").alias("old"), F.least("of_a", "of_b").alias("new"))
                 .groupBy("old").agg(F.min("new").alias("new")))
        hooks = steps.write_alone(hooks, f"{name}-hooks-{turn}")
        if hooks.isEmpty():
            return labels
        for jump in range(64):
            further = hooks.select(F.col("old").alias("new"), F.col("new").alias("end"))
            if hooks.join(further, "new", "left_semi").isEmpty():
                break
            hooks = steps.write_alone(hooks.join(further, "new", "left").select(
                "old", F.coalesce("end", "new").alias("new")), f"{name}-hooks-{turn}-{jump}")
        labels = steps.write_alone(labels.join(hooks, F.col("component") == F.col("old"), "left").select(
            "id", F.coalesce("new", "component").alias("component")), f"{name}-labels-{turn}")
    raise RuntimeError("components did not settle")


def in_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``component`` of the members of buckets that hold several components."""
    labelled = members.select("bucket", "id").join(labels, "id")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("last"))
    return labelled.join(mixed.where("least != last"), "bucket", "left_semi").select("bucket", "id", "component")


def pairs_with_hubs(mixed: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's hub with the members of other components.

    The hub is the member that meets most others over all buckets.  An original meets its
    copies in more buckets than these meet each other.
    """
    sizes = mixed.groupBy("bucket").agg(F.count("id").alias("size"))
    met = mixed.join(sizes, "bucket").groupBy("id").agg(F.sum("size").alias("met"))
    hubs = mixed.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id", "component")).alias("hub"))
    return (mixed.join(hubs, "bucket").where("component != hub.component")
            .select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct())


def grouped_rows(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """What ``group_near_duplicates`` returns, with the ``digest`` of each row's shingle set."""
    steps = Steps(docs.sparkSession, "near-duplicates")
    signed = steps.write_alone(signatures(docs, words).withColumn("row", F.monotonically_increasing_id()), "signatures")
    named = signed.where("doc_id is not null and digest is not null")
    # A class is named by the row that stands for it, as ids may repeat.
    first = F.min(F.struct("doc_id", "row"))
    classes = steps.write_alone(named.groupBy("digest").agg(first.alias("first"), F.count("row").alias("n")).select(
        "digest", F.col("first.doc_id").alias("doc_id"), F.col("first.row").alias("id"), "n"), "classes")
    rows = steps.write_alone(signed.drop("keys"), "rows")
    copies = steps.write_alone(rows.where("doc_id is not null").join(classes.where("n > 1").select("digest", "id"), "digest")
                               .where("row != id").select("row"), "copies")
    members = without_keys(named.select("row", "keys"), copies, "row").select(
        F.col("row").alias("id"), F.explode("keys").alias("bucket"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    labels = classes.select("id", F.col("id").alias("component"))
    firsts = steps.write_alone(members.groupBy("bucket").agg(F.min("id").alias("a"), F.count("id").alias("size"))
                               .where("size > 1"), "firsts")
    # Most buckets hold one text, so their members are left out before the join.
    members = steps.write_alone(split_by_keys(members, firsts, "bucket")[0].join(firsts, "bucket"), "members")
    steps.drop("signatures")
    pairs = steps.write_alone(members.where("id != a").select("a", F.col("id").alias("b")).distinct(), "pairs")
    # Only texts that share a bucket are ever compared, so the others are not shuffled.
    met = steps.write_alone(classes.join(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id", "left_semi")
                            .select("doc_id"), "met")
    texts = steps.write_alone(split_by_keys(texts, met, "doc_id")[0].join(met, "doc_id", "left_semi"), "texts")
    links = steps.write_alone(linked(pairs, classes, texts, words, similarity), "links")
    labels = join_components(steps, labels, links, "components")

    # Edited copies may be similar to their original alone, which needn't be the first of its buckets.
    mixed = steps.write_alone(in_mixed_buckets(members.where("size > 2"), labels), "mixed")
    steps.drop("members")
    if not mixed.isEmpty():
        links = steps.write_alone(linked(pairs_with_hubs(mixed), classes, texts, words, similarity), "hub-links")
        labels = join_components(steps, labels, links, "hub-components")
        mixed = in_mixed_buckets(mixed, labels)

    # What is left: members of buckets that still hold several components.
    apart = steps.write_alone(mixed.select("id", "component").distinct(), "apart")
    if not apart.isEmpty():
        rare = rare_shingles(texts.join(classes.join(apart, "id", "left_semi"), "doc_id"), words, similarity)
        rare = steps.write_alone(rare.join(apart, "id"), "rare")
        pairs = possible_pairs(rare, similarity)
        links = steps.write_alone(linked(pairs, classes, texts, words, similarity), "late-links")
        labels = join_components(steps, labels, links, "late-components")

    steps.drop("texts")
    labelled = classes.join(labels, "id")
    firsts = labelled.groupBy("component").agg(F.min(F.struct("doc_id", F.col("id").alias("row"))).alias("first"))
    component = labelled.join(firsts, "component").select("digest", "first")
    return rows.join(component, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
        .alias("component_id"), (F.col("doc_id").isNull() | F.col("first").isNull() | (F.col("row") == F.col("first.row")))
        .alias("kept"), "digest")


def group_near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``similarity`` per cent or more; ``component_id`` is the least id that links lead to, and
    one row with that id is kept.  A text without words is linked with nothing.  Rows
    repeating an id are judged each by its text.  A row without an id has no component and is
    kept.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return grouped_rows(docs, words, similarity).drop("digest")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that ``group_near_duplicates`` keeps: one of each component."""
    steps = Steps(docs.sparkSession, "near-duplicates-kept")
    rows = steps.write_alone(grouped_rows(docs, words, similarity).where("doc_id is not null")
                       .select("doc_id", "digest", "kept"), "rows")
    copies = rows.where("not kept").select("doc_id").distinct()
    whole = without_keys(docs, copies, "doc_id")
    # Ids with both kept and dropped rows: there the text decides, and of equal ones one stays.
    partly = steps.write_alone(
        rows.where("kept").join(copies, "doc_id", "left_semi").select("doc_id", "digest"), "partly")
    if partly.isEmpty():
        return whole
    digest = F.udf(lambda text: set_digest(shingle_set(text, words)), "binary")
    mixed = docs.join(partly.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("_digest", digest("text"))
    wanted = partly.where("digest is not null").select("doc_id", F.col("digest").alias("_digest"))
    texts = mixed.join(wanted, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"])
    return (whole.unionByName(texts.select(*docs.columns))
            .unionByName(mixed.where("_digest is null").select(*docs.columns)))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return group_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
