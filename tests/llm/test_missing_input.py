"""Corpus jobs and the pipeline when tables are empty or labels are missing, and pages with stray quotes."""

from __future__ import annotations

import pytest

import corpus_pipeline
from panelspark.llm import (decontaminate, fill_in_middle, html_text, language, mixing, near_duplicates, packing,
                            personal_data, secret_scan, top_k, toxicity)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
JOBS = [decontaminate.decontamination_job, fill_in_middle.fill_in_middle_job, html_text.main_text_job, language.language_job,
        mixing.mixing_job, near_duplicates.near_duplicates_job, packing.packing_job, personal_data.personal_data_job,
        secret_scan.secret_scan_job, top_k.top_k_job, toxicity.toxicity_job]


def write(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_languages_without_any_label(spark, tmp_path):
    rows = [(i, text, None, "a", 5) for i, text in enumerate(["some words", "", None, "12"])]
    found = language.language_job(spark, write(spark, tmp_path, documents=rows)).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_pipeline_without_labels_keeps_clean_documents(spark, tmp_path):
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate([*texts, texts[0]])]
    out = corpus_pipeline.run(spark, write(spark, tmp_path, documents=rows))
    # The copy goes; equal texts leave the first document.
    assert {r.doc_id for r in out.collect()} == set(range(6))


def test_stray_quotes_in_tags_hide_no_text():
    page = """<article><img alt="5" tall"><p>First</p><img alt='a > b' wide'><p title="x">Second</p><a href=x"y>Third</a></article>"""
    assert [text for _, text in html_text.parse_page(page)[1]] == ["First", "Second", "Third"]
