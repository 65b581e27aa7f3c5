"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline

LINE = "All rights to this text are reserved."
# Columns of the documents that bear the names of the stages' results.
SCHEMA = "doc_id long, text string, n_chars long, score string, offending int, n_lines string, leaks string, kept string"
OWN = ("own score", 7, "own lines", "own leaks", "own kept")


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    clean = {n: words(n, 60) for n in range(100)}
    toxic = {n: f"{words(n, 30)}. You zzgrolk zzfrumpet! {words(n, 5)}" for n in range(100, 150)}
    shared = {n: f"{words(n, 60)}\n{LINE}" for n in range(200, 204)}
    copies = {300: words(5, 60), 301: words(5, 60) + " end"}
    leaked = {400: f"{words(400, 40)} {words(999, 50)} {words(401, 40)}"}
    return clean | toxic | shared | copies | leaked | {500: None, 501: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": spark.createDataFrame([(n, t, len(t or ""), *OWN) for n, t in texts.items()], SCHEMA),
        "labels": spark.createDataFrame([(n, int(100 <= n < 150)) for n in range(150)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, words(999, 50))], "item_id long, text string")}
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_stage_keeps_clean_documents_and_their_columns(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [set(range(100, 150)), set(), {300, 301}, {400}]
    left = dict(texts)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, gone):
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names and dict(after.dtypes) == dict(docs.dtypes), name
        found = {row.doc_id: row for row in after.collect()}
        left = {n: t for n, t in left.items() if n not in dropped}
        if name == "line dedup":
            left |= {n: left[n].removesuffix(f"\n{LINE}") for n in (200, 201, 202)} | {500: ""}
        assert {n: row.text for n, row in found.items()} == left, name
        assert all(tuple(row)[3:] == OWN for row in found.values()), name
        if name == "line dedup":
            assert all(row.n_chars == len(row.text) for row in found.values())
        docs = spark.createDataFrame([tuple(row) for row in found.values()], SCHEMA)


def test_every_document_left_is_packed_once(spark, folder, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in packed) == [
        n for n in sorted(texts) if not (100 <= n < 150 or n in (300, 301, 400))]
    places = sorted((row.sequence_id, row.offset, row.length) for row in packed)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048
