"""Stages of the corpus pipeline on made-up rows with repeats, nulls and clashing names."""

from __future__ import annotations

import corpus_pipeline

ENGLISH = "the river runs past the old mill and then it turns north where the children throw stones at the water"
GERMAN = "der fluss fliesst an der alten muehle vorbei und wendet sich dann nach norden wo die kinder steine werfen"


def test_language_stage_keeps_repeated_rows_and_other_columns(spark):
    rows = [(n, text, lang, "mine") for n, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 5)]
    rows += [(20, ENGLISH, None, "mine"), (21, None, "en", "mine"), (22, "", "en", "mine"), (23, "12 34", None, "mine"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [*rows[:10], (20, ENGLISH, "en", "mine"), rows[0]]
    assert sorted(map(tuple, kept.collect())) == sorted(expected)
    assert corpus_pipeline.keep_known_language(spark, docs.where("false"), "").count() == 0


def test_language_stage_looks_at_each_text_once(spark):
    docs = spark.createDataFrame([(1, ENGLISH, "en"), (2, GERMAN, "de")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
