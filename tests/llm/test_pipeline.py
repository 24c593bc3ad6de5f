"""All stages on documents made up here, with a planted case for each stage."""

import os
import random

import corpus_pipeline
import pytest
from ironledger.session import scratch_path

SYLLABLES = {"aa": "la lo mi ka ne su", "bb": "sch ung ber tz ach ob"}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, lang, n=90):
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n)]


def documents():
    """Documents with a menu line each, and the ids of those that have to go, by reason."""
    rows = [(k, f"Home news sport weather contact\n{' '.join(prose(k, lang))}", lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    passage = prose(900, "aa", 20)
    rows.append((100, " ".join([*prose(901, "aa", 40), *passage]), "aa"))
    base = prose(902, "bb", 200)
    rows += [(110, " ".join(base), "bb"), (111, " ".join(base), "bb"), (112, " ".join([*base[:90], "ungung", *base[91:]]), "bb")]
    rows += [(120, None, "aa"), (121, "", None), (122, "12 34 56", "bb")]
    return [(k, text, lang, "s", None if text is None else len(text)) for k, text, lang in rows], " ".join(passage)


@pytest.fixture(scope="module")
def folder(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows, passage = documents()
    path = scratch_path(spark, "t-corpus")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_its_own_case(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(kept & {110, 111, 112}) == 1
    assert kept - {110, 111, 112} == set(range(60))


def test_stages_keep_the_columns_and_drop_the_menu(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned = corpus_pipeline.recurring_lines(spark, docs, folder)
    assert cleaned.dtypes == docs.dtypes
    for row in cleaned.filter("doc_id < 60").collect():
        assert row.text == " ".join(prose(row.doc_id, row.lang)) and row.n_chars == len(row.text)


def test_a_folder_without_documents(spark, folder):
    path = scratch_path(spark, "t-no-documents")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
