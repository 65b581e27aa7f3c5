"""Each operator against a plain brute-force version, on small rows made up for the test."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearken.llm import (
    benchmark_leaks,
    binary_search,
    encoding,
    few_keys,
    near_duplicates,
    packing,
    shared_lines,
    token_counts,
    token_files,
    toxicity,
    url_reputation,
)
from hearken.llm.main_text import extract_main_text, main_text
from hearken.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, n_lines string, source string"
ODD = [None, "", " ", "one", "a  b \n c\td", "don't x's <|endoftext|> \x01 y.", "é É ñ 𝔘 ٣٤ 1234", "ha ha ha\n\n", "x" * 300]


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, line = words(1, 200), "This licence line is in many documents."
    near = base.replace(base.split()[100], "changed", 1)
    return [*ODD, base, base, near, f"{line}\n{words(2, 30)}", f"{words(3, 30)}\n  {line.upper()} ", f"{line}\nend",
            words(4, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra column n_lines clashes with a result column.
    return spark.createDataFrame([(i, t, "own", "s") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


def encoded(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(vocabulary, texts, name):
    with open(vocabulary(name), encoding="utf-8") as file:
        encoder = encoding.PieceEncoder(file.read(), cache_pieces=50)
    for chunk in encoding.in_chunks(texts, 500):  # the cache starts anew several times
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(chunk)] == encoded(vocabulary(name), chunk)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_pieces_are_put_together_from_known_words(vocabulary, name):
    with open(vocabulary(name), encoding="utf-8") as file:
        encoder = encoding.PieceEncoder(file.read())
    encoder.encode(["Été, then Über.\nAlpha beta gamma."])
    encoder.tokenizer = encoder.model = None  # nothing is left to encode
    text = "Été then, Über,\nAlpha beta.\nAlpha gamma, then."
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoded(vocabulary(name), [text])[0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_mixture_of_characters_gives_the_library_ids(vocabulary, name):
    """Made-up texts of letters, marks and white space in any order."""
    pick = random.Random(5)
    signs = [*"abstTHE éÉßÿ×÷İıſœ .,;:!?-_()[]{}<>|#'\"`~\n\n  19\t\u0301\u0338\xa0\xad", "'s", "'LL", "<|endoftext|>"]
    texts = ["".join(pick.choices(signs, k=pick.randint(1, 60))) for _ in range(5000)]
    with open(vocabulary(name), encoding="utf-8") as file:
        encoder = encoding.PieceEncoder(file.read())
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == encoded(vocabulary(name), texts)


def test_token_counts(docs, texts, vocabulary):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in
           token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()}
    ids = encoded(vocabulary("byte_bpe_50k.json"), texts)
    assert got == {i: (len((t or "").encode()), len(ids[i])) for i, t in enumerate(texts)}


def test_token_files_round_trip(spark, docs, texts, vocabulary, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), vocabulary("byte_bpe_50k.json"), 2)
    start = 0
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    for row, ids in zip(got, encoded(vocabulary("byte_bpe_50k.json"), texts), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        start += row.n_tokens


def test_packing_is_whole_and_tight(docs, texts, vocabulary):
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=64).collect()
    ids = [[*i, 0] for i in encoded(vocabulary("word_bpe_49k.json"), texts)]
    assert len(rows) == sum(-(-len(i) // 64) for i in ids)
    filled = defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.start == 64 * r.piece and len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(filled) <= sum(map(len, ids)) / 64 + 2


def test_places_come_close_to_the_lower_bound():
    pick = np.random.default_rng(0)
    counts = {int(k): int(v) for k, v in Counter(np.clip(pick.lognormal(6, 1, 5000), 1, 2048).astype(int)).items()}
    found = packing.places(counts)
    sequences = max(first + last - start for _, start, last, first, _ in found) + 1
    assert sequences <= 1.01 * sum(k * v for k, v in counts.items()) / 2048 + 1
    assert packing.places({}) == []


def test_shared_lines(docs, texts):
    low = str.maketrans(shared_lines.UPPER, shared_lines.LOWER)
    key = lambda line: line.strip(shared_lines.BLANKS).translate(low)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in shared_lines.drop_shared_lines(docs).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].source == "s"
    assert any(r.n_dropped for r in got.values())


def test_near_duplicates_match_brute_force(spark, docs, texts):
    more = [f"{words(9, 60)} {words(n, 20)}" for n in range(40)]  # all share a passage, few are linked
    rows = [*texts, *more]
    low = str.maketrans(shared_lines.UPPER, shared_lines.LOWER)
    sets = []
    for t in rows:
        w = re.findall("[^\x20\x09-\x0D]+", (t or "").translate(low))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(table).collect()}
    assert [got[i].component_id for i in range(len(rows))] == group
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_only_texts_with_a_common_bucket_are_compared(spark, monkeypatch):
    copy, seen, linked = words(30, 60), [], near_duplicates.linked

    def watched(pairs, classes, texts, *rest):
        seen.append({r.doc_id for r in texts.collect()})
        return linked(pairs, classes, texts, *rest)

    monkeypatch.setattr(near_duplicates, "linked", watched)
    rows = [(0, copy), (1, f"{copy} end"), *((n, words(n + 31, 60)) for n in range(2, 9))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(table).where("not kept").count() == 1
    assert seen == [{0, 1}]


def test_rows_without_a_partner_are_left_out_of_joins(spark, monkeypatch):
    copy, seen, split = words(30, 60), defaultdict(list), few_keys.split_by_keys

    def watched(rows, keys, name):
        parts = split(rows, keys, name)
        seen[name].append((parts[0].count(), rows.count()))
        return parts

    monkeypatch.setattr(near_duplicates, "split_by_keys", watched)
    rows = [(0, copy), (1, f"{copy} end"), *((n, words(n + 31, 60)) for n in range(2, 9))]
    near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert seen["doc_id"] == [(2, 9)]
    (joined, members), = seen["bucket"]
    assert members == 9 * near_duplicates.BANDS and joined <= 2 * near_duplicates.BANDS


def test_documents_without_copies_stay_where_they_are(spark):
    """Shuffled rows would come back sorted by id or hash."""
    rows = [(40, f"{words(31, 60)} end"), *((n, words(n + 31, 60)) for n in reversed(range(40)))]
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set(name, before)
    assert [r.doc_id for r in left] == list(reversed(range(40)))


@pytest.mark.parametrize("kind", ["int", "long", "string"])
def test_rows_are_split_by_keys_of_another_type(spark, kind):
    rows = spark.createDataFrame([(n,) for n in [None, *range(200), 7]], "id long").select(F.col("id").cast(kind), F.lit("x"))
    keys = spark.createDataFrame([(n,) for n in [None, *range(0, 400, 7), 7]], "id long")
    possible, others = few_keys.split_by_keys(rows, keys, "id")
    assert possible.columns == others.columns == rows.columns
    assert possible.count() + others.count() == rows.count()
    assert {n for n in range(0, 200, 7)} <= {int(r.id) for r in possible.where("id is not null").collect()}
    left = few_keys.without_keys(rows, keys, "id").collect()
    assert Counter(r.id and int(r.id) for r in left) == Counter([None, *(n for n in range(200) if n % 7)])


def test_similar_texts_meet_in_a_crowded_bucket(spark):
    """Two texts of similarity 0.75 share one bucket only, with many others that hold the same passage."""
    def keys(text):
        shingles = shingle_set(text)
        return set(near_duplicates.band_keys(near_duplicates.signature(
            shingles, near_duplicates.BANDS * near_duplicates.ROWS), near_duplicates.BANDS).tolist())

    for seed in range(100_000):
        passage = words(f"passage {seed}", 154)
        pair = [f"{passage} {words(f'{end} {seed}', 25)}" for end in "ab"]
        common = keys(pair[0]) & keys(pair[1])
        if len(common) == 1:
            break
    crowd = (f"{passage} {words(n, 60)}" for n in range(100_000))
    crowd = list(islice((text for text in crowd if common <= keys(text)), 40))
    table = spark.createDataFrame(list(enumerate([*crowd, *pair])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(table).collect()}
    assert got == {i: min(i, 40) for i in range(42)}


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    one, two, three = (words(f"repeated {n}", 40) for n in range(3))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (3, f"{three} end"), (4, ""), (4, ""), (4, two), (None, one)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.drop_near_duplicates(table).collect()
    assert Counter(map(tuple, left)) - Counter([(3, three), (3, f"{three} end")]) == Counter(
        [(1, one), (2, two), (4, ""), (4, ""), (None, one)])
    assert sum(r.doc_id == 3 for r in left) == 1
    groups = near_duplicates.group_near_duplicates(table).where("kept").collect()
    assert sorted(r.doc_id or 0 for r in groups) == [0, 1, 2, 3, 4, 4]


def test_reordered_benchmark_passages_are_found(spark, docs):
    item = words(20, 40).split()
    moved = " ".join([*words(21, 50).split(), *item[20:], "between", *item[:20], *words(22, 50).split()])
    part = " ".join([*words(23, 50).split(), *item[:12]])
    table = docs.select("doc_id", "text").unionAll(
        spark.createDataFrame([(100, moved.upper()), (101, part)], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "one"), (4, "")], "item_id long, text string")
    found = benchmark_leaks.find_benchmark_leaks(table, bench).where("size(leaks) > 0").collect()
    assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in found] == [(100, [1])]
    assert sorted(t.n_words for t in found[0].leaks[0].tiles) == [20, 20] and found[0].leaks[0].coverage == 1


def test_nearest_codes_match_brute_force(spark):
    pick = np.random.default_rng(3)
    codes = pick.integers(-2**63, 2**63, 300)
    codes[50:120] = codes[7]  # a common vector
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, (999, None)], "id long, code long")
    got = defaultdict(list)
    for r in binary_search.nearest_codes(table, table.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.distance, r.id))
    assert len(got) == 15
    for query, answers in got.items():
        assert answers == sorted((((a ^ rows[query][1]) & (2**64 - 1)).bit_count(), i) for i, a in rows)[:5]


def test_vectors_longer_than_a_code_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0, -1.0, 1.0]), (2, [-1.0] * 63 + [1.0]), (3, None)], "id long, embedding array<float>")
    assert [r.code for r in binary_search.sign_codes(table).orderBy("id").collect()] == [5, -2**63, None]
    longer = spark.createDataFrame([(1, [1.0] * 65)], "id long, embedding array<float>")
    with pytest.raises(Exception, match="65 elements"):
        binary_search.sign_codes(longer).collect()


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    # Made-up documents: every third holds one of two made-up offensive words.
    make = lambda i: ". ".join([words(i, 8), words(i + 1000, 6) + (" zorgle" if i % 6 else " quibblat") * (i % 3 == 0),
                                words(i + 2000, 8)])
    table = spark.createDataFrame([(i, make(i)) for i in range(400)] + [(900, ""), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.learn_toxicity(table, labels))
    rows = scored.where(toxicity.held_out(scored.doc_id)).collect()
    right = [(r.score >= 0.5) == (r.doc_id < 400 and r.doc_id % 3 == 0) for r in rows]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in rows)
    bad = next(r for r in rows if r.offending)
    assert re.search("zorgle|quibblat", bad.text[bad.offending[0].start:bad.offending[0].end])
    # Long clean texts, of one sentence or of many, score like short ones.
    model = toxicity.learn_toxicity(table, labels)
    score = lambda text: model.score(text, model.sentences(text))
    clean = ". ".join(make(i) for i in range(401, 3000) if i % 3)
    assert max(score(clean), score(". ".join([make(401)] * 4000))) < 0.1 < 0.9 < score(f"{clean}. It is zorgle. {clean}")
    flat = toxicity.learn_toxicity(table, labels.where("toxic = 0"))  # nothing to tell apart
    assert not flat.weights and flat.clean < 0.5


def test_long_texts_leave_room_for_others_in_the_toxicity_sample(spark):
    # Made-up documents with a made-up offensive word; the first two toxic ones sampled are very long.
    ids = [r.id for r in spark.range(400).where(~toxicity.held_out(F.col("id"))).orderBy(F.xxhash64("id")).collect()]
    rows = [(n, words(n, 10) + " zorgle" * (i % 2 == 0) + " long" * (20_000 if i == 0 else 9_000 if i == 2 else 0))
            for i, n in enumerate(ids)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(i % 2 == 0)) for i, n in enumerate(ids)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(table, labels, sample_chars=80_000).weights["zorgle"] > 0


def test_url_rules_and_reputation(spark):
    urls = ["https://A.example.org/es/1", "http://example.org/en/12?x", "x://b.org", None, "no scheme", "http://n.com/de/#a",
            "http://bad.net/x", "http://good.net/x", "http://new.net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("http://bad.net/p", 1)] * 60 + [("http://good.net/p", 0)] * 200 + [("http://good.net/p", None)]
    got = url_reputation.judge_urls(pages, spark.createDataFrame(seen, "url string, bad int")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("b.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("n.com", "/de/", "com/de/", "block"), ("bad.net", "/x", None, "block"), ("good.net", "/x", None, "allow"),
        ("new.net", "/x", None, "allow")]


def test_main_text(spark):
    story = words(30, 30)
    page = (f"<header>Site</header><nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>{story}<br>more"
            "<div class='ad'>buy</div><p>end</article><div id=comments><p>nice</div><footer>&copy;</footer>")
    plain = f"<body><div><a>Home</a></div><div><h2>T</h2><p>{story}</p><p>end</p></div><form>ask</form><div><a>x</a>"
    assert main_text(page) == f"T & U\n{story} more\nend"
    assert main_text(plain) == f"T\n{story}\nend"
    table = spark.createDataFrame([(1, None), (2, ""), (3, "<script>x</script>"), (4, "a  <b>b</b>")], "page_id long, html string")
    assert [r.text for r in extract_main_text(table).orderBy("page_id").collect()] == ["", "", "", "a b"]


@pytest.mark.parametrize("tasks", [1, 7, 70])
def test_frequent_pieces_of_many_tasks(spark, monkeypatch, tasks):
    monkeypatch.setattr(token_counts, "SKETCHES_MERGED", 4)  # several rounds of merges
    table = spark.createDataFrame([("often " * (n % 3) + f"w{n % 90} most most most",) for n in range(900)], "text string")
    assert token_counts.frequent_pieces(table.repartition(tasks), 2) == ["most", "often"]
    assert token_counts.frequent_pieces(table.limit(0), 2) == []


def test_a_line_of_most_documents_is_dropped_from_all_but_one(spark):
    line = "This line is in every document of the table."
    table = spark.createDataFrame([(n, f"{line}\n{line}\ntext {n}") for n in range(500)], "doc_id long, text string")
    found = {row.doc_id: row for row in shared_lines.drop_shared_lines(table.repartition(5)).collect()}
    assert {n: row.text for n, row in found.items()} == {n: f"text {n}" for n in range(499)} | {
        499: f"{line}\n{line}\ntext 499"}


STORY = "<p>" + "</p><p>".join(words(seed, 40) for seed in range(60, 64)) + "</p>"
STORY_TEXT = "\n".join(words(seed, 40) for seed in range(60, 64))


@pytest.mark.parametrize("page, text", [
    (f"<article><h2>Also new</h2><p>A teaser.</p></article><div>{STORY}</div>", STORY_TEXT),
    (f"<article>{STORY}<p>end</p></article><div><p>{words(64, 30)}</p></div>", f"{STORY_TEXT}\nend"),
    (f"<article>{STORY}<p class='share-price'>up 3</p><p id='search-engines'>find</p></article>",
     f"{STORY_TEXT}\nup 3\nfind"),
    (f"<div class='post has-comments'>{STORY}</div>", STORY_TEXT),
    (f"<article>{STORY}<ol class='commentlist'><li>{words(65, 90)}</ol><div id='comment-12'>so true</div></article>",
     STORY_TEXT),
    (f"<article>{STORY}{'<div class=ad>buy</div>' * 9}<p>end</p></article>", f"{STORY_TEXT}\nend"),
    ("<article></article><div class='comments'>nice</div>", ""),
])
def test_text_outweighs_marks(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("seed", range(20))
def test_main_text_of_pages_put_together_at_random(seed):
    pick = random.Random(seed)
    around = ["<nav><a href='/'>Home</a> and more</nav>", "<div class='Side sidebar-left'><p>Read this</div>",
              "<script>if (a < b) '<p>no</p>'</script>", "<!-- <p>no</p> -->", "<form>Your name <input></form>",
              f"<section id=comments><p>{words(seed, 50)}</section>", "<style>p{}</style>", "<aside>By the way</aside>"]
    parts = [words(1000 * seed + n, pick.randint(1, 60)) for n in range(pick.choice([5, 30, 3000]))] + [words(seed, 60)]
    tag = pick.choice(["article", "main", "div"])
    story = "".join(f"<p>{part.replace(' ', pick.choice([' ', '&#32;', chr(10), ' <b></b> ']))}</p>"
                    + (pick.choice(around) if pick.random() < 0.2 else "") for part in parts)
    page = "".join(pick.choices(around, k=4)) + f"<{tag}>{story}</{tag}>" + "".join(pick.choices(around, k=4))
    assert main_text(page) == "\n".join(parts)


def test_empty_tables(spark, docs, vocabulary, tmp_path):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    token_files.write_token_files(none, str(tmp_path / "none"), vocabulary("byte_bpe_50k.json"), 2)
    for table in (token_counts.count_tokens(none, vocabulary("byte_bpe_50k.json")),
                  token_files.read_token_files(spark, str(tmp_path / "none")),
                  packing.pack_documents(none, vocabulary("word_bpe_49k.json")),
                  shared_lines.drop_shared_lines(none), near_duplicates.group_near_duplicates(none),
                  benchmark_leaks.find_benchmark_leaks(none, bench),
                  toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels))):
        assert table.count() == 0
