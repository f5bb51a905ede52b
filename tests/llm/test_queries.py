"""Tests for the built-in corpus queries and pipeline on provided, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, run_sql
from tests.llm import test_decontamination
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_documents
from tests.running import run_queries_concurrently
from tripgauge.llm import queries, queries_sql
from tripgauge.llm.__main__ import main

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
QUERIES = (corpus_pipeline.run, *queries.QUERIES)
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": doc_id, "text": text} for doc_id, text in edge_case_documents()
    ],
    "labels": [{}, {"doc_id": 9001, "quality": 0}, {"doc_id": 9002}],
    "benchmark": [
        {},
        {"item_id": 900, "text": "Highest id"},
        {"item_id": 1000, "text": "highest"},
    ],
    "embeddings": [{}, {"vec_id": 5000}, {"vec_id": 5050, "embedding": [np.nan] * 64}],
    "pages": [{}, {"page_id": 9001, "html": ""}],
}


def run_all_queries(spark, data_dir) -> dict:
    return run_queries_concurrently(
        {query: partial(query, spark, str(data_dir)) for query in QUERIES}
    )


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    """Copy the input tables to a temp directory, adding edge-case rows and conflicting columns."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        for column in sorted(set(CONFLICTING_COLUMNS) - set(table.column_names)):
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return corpus_dir


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    return run_all_queries(spark, data_dir)


@pytest.fixture(scope="module")
def supplied(results, medium_dir):
    """Return a function that inner-joins a query's result to the named original input tables."""

    def join_with_inputs(query, *table_names: str) -> pd.DataFrame:
        result = results[query].result()
        for name in table_names:
            table = pq.read_table(f"{medium_dir}/{name}.parquet")
            result = result.join(
                table, table.column_names[0], join_type="inner", right_suffix="_given"
            )
        return result.to_pandas()

    return join_with_inputs


def test_empty_tables_yield_empty_results_with_same_schema(
    spark, data_dir, results, tmp_path
):
    for name in TABLES:
        filename = f"{name}.parquet"
        pq.write_table(
            pq.read_schema(data_dir / filename).empty_table(), tmp_path / filename
        )
    for query, future in run_all_queries(spark, tmp_path).items():
        assert_same_rows(future.result(), results[query].result().slice(0, 0))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.find_benchmark_passages, queries_sql.FIND_BENCHMARK_PASSAGES),
    ],
    ids=["nearest", "passages"],
)
def test_results_match_reference_sql(results, data_dir, query, statement):
    assert_same_rows(results[query].result(), run_sql(statement, data_dir))


def test_language_identification_is_accurate_on_holdout(supplied):
    pdf = supplied(queries.identify_languages, "documents")
    assert pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.99
    assert pdf.score.between(0, 1).all()


def test_quality_predictions_are_accurate_on_holdout_for_both_classes(supplied):
    pdf = supplied(queries.score_quality, "labels").query("held_out")
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() > 0.85
    assert (pdf.predicted == (pdf.score >= 0.5)).all()


def test_license_is_detected_iff_document_has_notice(supplied):
    pdf = supplied(queries.find_licenses, "documents")
    has_notice = pdf.text.str.contains(
        r"(?i)(?:licensed|released)\W+under|rights\W+reserved"
    )
    assert has_notice.any()
    assert pdf.license.notna().equals(has_notice)


def test_expected_token_shares_match_domain_weights(results):
    pdf = results[queries.mix_domains].result().to_pandas()
    for name, weight in queries.DOMAIN_WEIGHTS.items():
        share = (pdf.rate * pdf.n_tokens * pdf[f"p_{name}"]).sum() / pdf.n_tokens.sum()
        assert share == pytest.approx(weight, abs=0.002)


def test_extracted_page_text_matches_article_content(supplied):
    for row in supplied(queries.extract_page_texts, "pages").itertuples():
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<.*?>", " ", article_html)).split()
        )
        assert row.n_chars == len(row.text)


def test_cli_publishes_query_result(data_dir, results, folder):
    main(["find_licenses", "--tables", str(data_dir), "--output", folder.path])
    published_df = folder.published().read_table("result")
    assert_same_rows(published_df, results[queries.find_licenses].result())


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, results, folder):
    docs_df = queries.table(spark, str(data_dir), "documents")
    stage_outputs = []
    input_table = docs_df.toArrow()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = folder.write_table(name, stage(spark, docs_df, str(data_dir)))
        stage_outputs.append(docs_df.toArrow())
    assert all(
        table.column_names == input_table.column_names for table in stage_outputs[:-1]
    )
    identified, deduplicated, decontaminated, mixed, stored = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )

    assert set(range(1_000)) <= set(identified)
    assert not set(identified) & {9001, 9002, 9003, 9004}
    duplicate_groups = (
        results[queries.group_near_duplicates]
        .result()
        .to_pandas()
        .query("0 <= doc_id < 1000")
    )
    assert set(deduplicated) & set(range(1_000)) == set(duplicate_groups.component_id)
    benchmark_items = pq.read_table(
        data_dir / "benchmark.parquet", columns=["item_id", "text"]
    ).to_pylist()
    assert set(decontaminated) == {
        row["doc_id"]
        for row in stage_outputs[1].to_pylist()
        if not test_decontamination.brute_force_contamination(
            row["text"], map(dict.values, benchmark_items)
        )[1]
    }
    assert len(identified) > len(deduplicated) > len(decontaminated) > len(mixed)
    assert max(mixed.values()) > 1
    assert stored == mixed
    assert_same_rows(stage_outputs[-1], results[corpus_pipeline.run].result())
