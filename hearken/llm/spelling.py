"""Grouping of spelling variants: rare words one edit away from a much more frequent one.

Words become vectors of letter counts.  One edit changes these counts by at most two in total,
or by exactly one between words whose lengths differ.  Words of one length are sorted by their
vectors into blocks, each with a box around its vectors.  Pairs of blocks of equal or
neighbouring lengths are searched with k-d trees that skip every box too far away, and only the
few words left are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearken.llm.stages import Steps
from hearken.llm.trees import Tree, grow

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT, LEAST_RATIO = 7, 2, 10
#: Words and letters in a block, words in a leaf, and words looked up at once.
BLOCK_WORDS, BLOCK_LETTERS, LEAF, LOOKUP = 20_000, 2_000_000, 8, 500
#: Distinct words a task counts before it passes them on.
COUNTED = 500_000


def word_counts(texts: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n`` for every run of letters of that length, with A-Z in lower case."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches):
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                # Bytes are lowered in A-Z only.
                counts.update(run.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower()
                                          .decode("utf-8", "surrogatepass")))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often a word has each of a to z, and any other letter; counts end at 2.

    Putting letters together or ending counts never makes two words differ by more.
    """
    counts = np.zeros((len(words), 27), dtype=np.int64)
    joined = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) - ord("a")
    np.add.at(counts, (np.repeat(np.arange(len(words)), [len(w) for w in words]),
                       np.where((joined >= 0) & (joined < 26), joined, 26)), 1)
    return np.minimum(counts, 2).astype(np.int8)


def blocks(words: DataFrame) -> DataFrame:
    """Words of one length with like letters in one row, named by the ``first`` of them, with their box."""
    def lettered(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array([len(w) for w in words], pa.int32()),
                 pa.array([row.tobytes() for row in letter_counts(words)], pa.binary())],
                names=["word", "n", "length", "letters"])

    def cut(batches):
        words, counts = [], []

        def block():
            letters = letter_counts(words)
            return pa.RecordBatch.from_arrays(
                [pa.array([value]) for value in (words[0], len(words[0]), letters.min(axis=0).tolist(),
                                                 letters.max(axis=0).tolist(), words, counts)],
                names=["first", "length", "low", "high", "words", "counts"])

        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                if words and (len(word) != len(words[0]) or len(words) == BLOCK_WORDS
                              or len(words) * len(word) > BLOCK_LETTERS):
                    yield block()
                    words, counts = [], []
                words.append(word)
                counts.append(n)
        if words:
            yield block()

    return (words.mapInArrow(lettered, "word string, n long, length int, letters binary")
            .repartitionByRange("length", "letters").sortWithinPartitions("length", "letters", "word")
            .select("word", "n").mapInArrow(cut, "first string, length long, low array<long>, high array<long>, "
                                                 "words array<string>, counts array<long>"))


def box_gap(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Least difference in letters between words from two boxes."""
    above, below = F.zip_with(low, other_high, lambda a, b: a - b), F.zip_with(other_low, high, lambda a, b: a - b)
    return F.aggregate(F.zip_with(above, below, lambda a, b: F.greatest(a, b, F.lit(0))), F.lit(0).cast("long"),
                       lambda total, gap: total + gap)


def bits(counts: np.ndarray) -> np.ndarray:
    """Each row of letter counts as one number with as many bits set for a letter as it occurs.

    Two rows differ by as much as their numbers differ in bits.
    """
    places = np.arange(27, dtype=np.uint64)
    return sum(((counts >= n).astype(np.uint64) << (2 * places + np.uint64(n - 1))).sum(axis=1, dtype=np.uint64) for n in (1, 2))


def within(tree: Tree, points: np.ndarray, sought: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``sought``, row of ``points``) that differ by at most ``radius``.

    Both are ``bits``, and so are the boxes of ``tree``, which holds ``points``.
    """
    rows, nodes = np.arange(len(sought)), np.zeros(len(sought), dtype=np.int64)
    for level, (low, high) in enumerate(zip(tree.low, tree.high, strict=True)):
        own = sought[rows]
        near = np.bitwise_count((low[nodes] & ~own) | (own & ~high[nodes])) <= radius
        rows, nodes = rows[near], nodes[near]
        if level < tree.depth:
            rows, nodes = np.repeat(rows, 2), (2 * nodes[:, None] + [0, 1]).ravel()
    found = tree.leaves()[nodes]
    rows, found = np.repeat(rows, found.shape[1]), found.ravel()
    rows, found = rows[found < len(points)], found[found < len(points)]
    near = np.bitwise_count(points[found] ^ sought[rows]) <= radius
    return rows[near], found[near]


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters become equal by one replaced letter or, if ``long`` is longer, one inserted."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    lead = np.cumprod(short == long[:, :size], axis=1).sum(axis=1)
    trail = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return lead + trail >= size


def near_words(blocks: DataFrame) -> DataFrame:
    """Each ``word`` with every ``near`` one and how often that occurs, ``near_n``."""
    side = lambda name: blocks.select(*[F.col(c).alias(f"{c}_{name}") for c in ("first", "length", "low", "high")])
    # Blocks meet those of their own length once, and those one letter longer.
    pairs = (side("a").withColumn("length_b", F.explode(F.array("length_a", F.col("length_a") + 1)))
             .join(side("b"), "length_b")
             .where((F.col("length_a") < F.col("length_b")) | (F.col("first_a") <= F.col("first_b")))
             .where(box_gap(*[F.col(c) for c in ("low_a", "high_a", "low_b", "high_b")])
                    <= 2 - F.col("length_b") + F.col("length_a")).select("first_a", "first_b"))
    for name in ("a", "b"):
        pairs = pairs.join(blocks.select(*[F.col(c).alias(f"{c}_{name}") for c in ("first", "words", "counts")]), f"first_{name}")

    def searched(batches):
        for batch in batches:
            for a, counts_a, b, counts_b in zip(*(batch.column(c) for c in ("words_a", "counts_a", "words_b", "counts_b")),
                                                strict=True):
                yield from compared(*(side.values for side in (a, counts_a, b, counts_b)))

    # Little data but much work: a task for every few pairs of blocks.
    tasks = max(1, min(10_000, blocks.count() * 4))
    return pairs.repartition(tasks, "first_a", "first_b").select("words_a", "counts_a", "words_b", "counts_b").mapInArrow(
        searched, "word string, near string, near_n long")


def compared(a: pa.Array, counts_a: pa.Array, b: pa.Array, counts_b: pa.Array):
    """Near words between two blocks, or within one, in both directions."""
    words_a, words_b = a.to_pylist(), b.to_pylist()
    same, radius = words_a[0] == words_b[0], 2 if len(words_a[0]) == len(words_b[0]) else 1
    counts = letter_counts(words_b)
    tree, sought, points = grow(counts, LEAF), bits(letter_counts(words_a)), bits(counts)
    tree = Tree(tree.order, *([bits(box) for box in side] for side in (tree.low, tree.high)))
    letters = lambda words: np.array(words).view(np.uint32).reshape(len(words), -1)
    letters_a, letters_b = letters(words_a), letters(words_b)
    step = max(1, min(LOOKUP, BLOCK_LETTERS // len(words_a[0])))
    for start in range(0, len(words_a), step):
        own, found = within(tree, points, sought[start:start + step], radius)
        own += start
        edits = [one_edit(letters_a[own[i:i + step]], letters_b[found[i:i + step]]) for i in range(0, len(own), step)]
        near = np.concatenate(edits) if edits else np.zeros(0, dtype=bool)
        own, found = pa.array(own[near]), pa.array(found[near])
        names = ["word", "near", "near_n"]
        yield pa.RecordBatch.from_arrays([a.take(own), b.take(found), counts_b.take(found)], names=names)
        if not same:
            yield pa.RecordBatch.from_arrays([b.take(found), a.take(own), counts_a.take(own)], names=names)


def with_roots(steps: Steps, forms: DataFrame) -> DataFrame:
    """``word`` and the last form that its ``form`` leads to.  Forms grow in number, so no path returns."""
    roots = steps.write(forms.select("word", F.col("form").alias("root")), "roots")
    for turn in range(64):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = steps.write(roots.join(further, "root", "left").select(
            "word", F.coalesce("end", "root").alias("root")), f"roots-{turn}")
    return roots


def group_spellings(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                    least_ratio: int = LEAST_RATIO) -> DataFrame:
    """All words of ``text`` with their usual spelling.

    A word is a longest run of Latin letters, A-Z lowered, that has ``least_letters`` or more and
    occurs ``least_count`` times or more.  Returns ``word``; ``n``, how often it occurs;
    ``n_near``, how many words are one inserted, deleted or replaced letter away; ``form``, the
    most frequent of these (of equals the first in code-point order) if it occurs
    ``least_ratio`` times as often, else null; ``form_n``; and ``root``, where forms lead in the
    end, the word itself if it has none.  Null and empty texts have no words, repeated rows count
    again, and other columns are ignored.  An empty table gives an empty one.
    """
    steps = Steps(docs.sparkSession, "spelling")
    words = steps.write(word_counts(docs, least_letters).where(F.col("n") >= least_count), "words")
    near = near_words(steps.write(blocks(words), "blocks"))
    best = near.groupBy("word").agg(F.count("near").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = F.col("best.less") * -1 >= F.col("n") * least_ratio
    judged = steps.write(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "judged")
    roots = with_roots(steps, judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
