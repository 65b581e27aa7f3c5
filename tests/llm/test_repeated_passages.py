"""Removal of repeated passages against a plain search of all windows, on words made up for the test."""

import random

import pytest

from hearken.llm.repeated_passages import COVER, PERIOD, drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, row int"


def removed_words(docs, size=50):
    """What a dictionary of all windows says: kept words of each document."""
    split = [(doc, (text or "").encode().split()) for doc, text in docs]
    first = {}
    for doc, words in split:
        for i in range(len(words) - size + 1) if doc is not None else ():
            window = tuple(words[i:i + size])
            first[window] = min(first.get(window, doc), doc)
    result = []
    for doc, words in split:
        gone = {j for i in range(len(words) - size + 1) if doc is not None and first[tuple(words[i:i + size])] < doc
                for j in range(i, i + size)}
        result.append((doc, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)))
    return result


def test_any_two_places_meet_the_cover():
    assert all(any((i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER for d in range(PERIOD))
               for i in range(PERIOD) for j in range(PERIOD))


def test_every_repeated_window_is_found(spark):
    pick = random.Random(5)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage, long = words(50), words(400)
    texts = ["\n ".join(long), None, "", " \t", "one", " ".join(["same"] * 70), " ".join(["same"] * 49), " ".join(["same"] * 51),
             " ".join(long[:49]), " ".join(long[100:150]), " ".join(w.upper() for w in long[:60])]
    for i in range(40):  # the passage at every distance from the start, with a word missing now and then
        held = passage[:49] + ["other"] if i % 7 == 0 else passage
        texts.append("  ".join(words(i) + held + words(pick.randrange(60))))
    texts += [" ".join(long[i:i + 90] + words(5) + long[250:250 + i]) for i in range(0, 120, 10)]
    texts += [texts[0]] * 3
    docs = list(zip(pick.sample(range(1000), len(texts)), texts, strict=True))
    docs += [docs[0], docs[11], (docs[12][0], docs[13][1]), (None, texts[0])]
    table = spark.createDataFrame([(d, t, "own", 1) for d, t in docs], SCHEMA).repartition(5)
    found = drop_repeated_passages(table)
    assert found.columns == ["doc_id", "text", "n_words", "row", "n_removed"]
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted([(r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()], key=key) == sorted(
        removed_words(docs), key=key)


def test_other_windows_and_empty_tables(spark):
    docs = [(1, " ".join("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")), (2, " ".join("xabcdefghijklmnopqrstuvwxyzABCDEFy"))]
    table = spark.createDataFrame([(d, t, "own", 1) for d, t in docs], SCHEMA)
    got = sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(table, 31).collect())
    assert got == removed_words(docs, 31) and got[1][1] == "x y"
    assert drop_repeated_passages(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_passages(table, 30)
