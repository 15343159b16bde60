"""The whole pipeline on a small corpus.  All texts here are made up for the test."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, language string, quality string"
WORDS = {
    "en": "the gate was left open and sheep walked out over road while nobody saw them go home before night".split(),
    "de": "das tor stand offen und die schafe liefen hinaus auf straße während niemand sie gehen sah bevor nacht".split(),
}


def corpus(labelled: bool) -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for i in range(80):
        lang = "en" if i % 2 else "de"
        lines = [" ".join(rng.choice(WORDS[lang]) for _ in range(12)).capitalize() + "." for _ in range(8)]
        rows.append((i, "\n".join(lines), lang if labelled else None, "web", 0, "x", "y"))
    copies = [(100 + i, *rows[5][1:]) for i in range(10)]
    return [*rows, *copies, (200, None, "en", "web", 0, "", ""), (201, "", None, None, 0, "", ""), (202, "12 ½", "en", "web", 0, "", "")]


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline(spark, out_dir, labelled):
    spark.createDataFrame(corpus(labelled), SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    got = corpus_pipeline.run(spark, out_dir).collect()
    ids = {row.doc_id for row in got}
    # One source is taken one and a half times, so clean documents stay; copies and texts without words go.
    assert len(ids & set(range(80))) >= 79 and not ids & {*range(100, 110), 200, 201, 202}
    assert all(row.piece_ids and row.n_chars == len(row.text) and row.language == "x" and row.quality == "y" for row in got)


def test_no_documents(spark, out_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, out_dir).collect() == []


def test_each_text_is_judged_once(spark, out_dir):
    docs = spark.createDataFrame(corpus(True), SCHEMA)
    plan = corpus_pipeline.clean_lines(spark, docs, out_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
