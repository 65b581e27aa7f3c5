"""Vector codes against plain Lloyd iterations in Python integers, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest

from hearken.llm.vector_codes import PartTree, compress_vectors, distances

SCHEMA = "vec_id long, embedding array<float>, label string, error string"


def plain_codes(rows, parts, entries, rounds, scale=4096):
    kept = sorted(((i, [math.floor(x * scale) for x in v]) for i, v in rows
                   if v and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = [(i, [v[p * size:(p + 1) * size] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, x: min(range(len(books[p])), key=lambda e: (gap(x, books[p][e]), e))
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for _, v in cut:
            for p in range(parts):
                groups[p][nearest(p, v[p])].append(v[p])
        books = [[[sum(c) // len(g) for c in zip(*g, strict=True)] if g else old for g, old in zip(own, book, strict=True)]
                 for own, book in zip(groups, books, strict=True)]
    codes = [(i, "".join(f"{nearest(p, v[p]):02x}" for p in range(parts)),
              sum(gap(v[p], books[p][nearest(p, v[p])]) for p in range(parts))) for i, v in cut]
    return codes, books


@pytest.mark.parametrize("parts, entries, number", [(4, 16, 700), (2, 5, 90), (1, 3, 2)])
def test_codes_equal_plain_iterations(spark, parts, entries, number):
    pick = random.Random(number)
    centres = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + pick.gauss(0, 0.02) for x in pick.choice(centres)]) for i in range(number)]
    rows += [(number + i, rows[0][1]) for i in range(30)]  # equal vectors
    rows += [(-1, None), (-2, [None] * 8), (-3, [math.nan] * 8), (-4, [math.inf] + [0.0] * 7), (-5, [])]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    pick.shuffle(rows)
    table = spark.createDataFrame([(i, v, None, "own") for i, v in rows], SCHEMA).repartition(3)
    codes, books = compress_vectors(table, parts=parts, entries=entries)
    wanted, wanted_books = plain_codes(rows, parts, entries, 6)
    assert codes.columns == ["vec_id", "label", "error", "code"]
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == wanted
    assert books.tolist() == wanted_books


def test_ties_go_to_the_first_entry_and_packing_keeps_trees():
    points = np.random.default_rng(1).integers(-3, 4, (1000, 3))
    entries = np.concatenate([points[:9], points[:4]])
    tree = PartTree.unpack(points, PartTree.of(points).pack())
    nearest = distances(points, entries).argmin(axis=1)
    assert (tree.codes(entries) == nearest).all()
    counts, sums = tree.totals(entries)
    assert counts.tolist() == np.bincount(nearest, minlength=13).tolist()
    assert (sums == [points[nearest == e].sum(axis=0) for e in range(13)]).all()


def test_tables_without_vectors_and_unfit_ones(spark):
    table = spark.createDataFrame([(1, None, "a", "b")], SCHEMA)
    codes, books = compress_vectors(table)
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 9, "a", "b")], SCHEMA))
