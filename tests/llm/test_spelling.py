"""Spelling variants against a comparison of all words with each other, on words made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from hearken.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    forms = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w] or "", root(w), n, len(near[w]), counts.get(forms[w], 0)) for w, n in counts.items())


def changed(word, pick):
    at, letter = pick.randrange(len(word)), pick.choice("abcdeéÿ")
    return pick.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch):
    pick = random.Random(3)
    roots = ["".join(pick.choices("abcdeÉé", k=pick.randint(6, 12))) for _ in range(60)] + ["x" * 400]
    texts = [None, "", "1 2", "É" * 8 + " " + "é" * 8]
    for root in roots:
        once = [changed(root, pick) for _ in range(4)]
        twice = [changed(w, pick) for w in once]
        texts.append(" ".join([root] * 220 + [w.upper() if i % 3 else w for w in once for i in range(20)] + twice * 2))
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    for size in (20_000, 7):  # one block for each length, then many
        monkeypatch.setattr(spelling, "BLOCK_WORDS", size)
        found = spelling.group_spellings(table)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect()) == plain_groups(texts)
    assert any(r[1] and r[1] != r[2] for r in plain_groups(texts))  # some forms lead on
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_letter_counts_bound_edits():
    pick = random.Random(4)
    for _ in range(300):
        word = "".join(pick.choices("abcdeéÿ", k=pick.choice([7, 9, 600])))
        other = changed(word, pick)
        gap = np.abs(np.diff(spelling.letter_counts([word, other]).astype(int), axis=0)).sum()
        assert gap <= (2 if len(word) == len(other) else 1)
