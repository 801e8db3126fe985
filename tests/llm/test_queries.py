"""Tests for the reports and pipeline on the sample corpus, edge-case rows and empty input."""

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from leafmill.llm import bpe, corpus, queries, queries_sql
from tests.building import arrow_table
from tests.comparing import get_physical_plan, collect_sorted, run_sql
from tests.llm import by_hand

REPORTS = (
    queries.repeated_substrings,
    queries.near_duplicate_groups,
    queries.repeated_lines,
    queries.toxic_passages,
    queries.token_round_trip,
    queries.personal_data_spans,
    queries.rule_verdicts,
    queries.document_languages,
    queries.quality_scores,
    queries.benchmark_leaks,
)


def sha256(data: str | bytes | None) -> str:
    return hashlib.sha256(
        data if isinstance(data, bytes) else (data or "").encode()
    ).hexdigest()


def write_corpus(output_dir, **tables) -> str:
    for name, schema in corpus.SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_reports(spark, data_dir: str, reports=REPORTS) -> dict:
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                reports,
                pool.map(
                    lambda report: collect_sorted(report(spark, data_dir)), reports
                ),
            )
        )


@pytest.fixture(scope="module")
def results(spark, corpus_dir) -> dict:
    return run_reports(spark, corpus_dir)


@pytest.fixture(scope="module")
def rows(table_rows) -> list[tuple]:
    return sorted(table_rows("documents", "doc_id", "text"))


def test_exact_reports_match_brute_force(results, rows, table_rows):
    benchmark_items = table_rows("benchmark", "item_id", "text")
    leaks = {row[:4] for row in results[queries.benchmark_leaks]}
    assert leaks and leaks == by_hand.find_contained_items(
        rows, benchmark_items, 5, 0.8
    )
    assert results[queries.near_duplicate_groups] == by_hand.components(rows, 4, 0.85)
    assert results[queries.repeated_lines] == [
        (doc_id, *counts, sha256(text))
        for doc_id, text, *counts in by_hand.lines_left(rows, 20, 3, max)
    ]
    byte_sizes = (len(text.encode()) for _, text in rows)
    assert results[queries.repeated_substrings] == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for size, (doc_id, removed_spans, retained_bytes) in zip(
            byte_sizes, by_hand.bytes_left(rows, 400)
        )
    ]


@pytest.mark.parametrize(
    "name",
    ["benchmark_leaks", "repeated_lines", "near_duplicate_groups", "rule_verdicts"],
)
def test_report_matches_reference_sql(results, corpus_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), corpus_dir, corpus.SCHEMAS)
    assert results[getattr(queries, name)] == sorted(
        zip(*expected.to_pydict().values())
    )


def test_per_document_reports_match_python_reference(results, rows):
    def serialize_pii_spans(text: str) -> str:
        return ",".join(
            ":".join(map(str, span)) for span in by_hand.base_pii_spans(text)
        )

    for i, (_, text) in enumerate(rows):
        assert results[queries.rule_verdicts][i][1:7] == by_hand.quality_metrics(text)
        assert results[queries.personal_data_spans][i][5] == sha256(
            serialize_pii_spans(text)
        )
        assert results[queries.token_round_trip][i][3] == sha256(text)


@pytest.mark.parametrize(
    ("report", "table", "label", "column", "bar"),
    [
        (queries.document_languages, "documents", "lang", 2, 0.95),
        (queries.quality_scores, "labels", "quality", 3, 0.95),
        (queries.toxic_passages, "labels", "toxic", 3, 0.8),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_documents(
    results, table_rows, report, table, label, column, bar
):
    true_labels = dict(table_rows(table, "doc_id", label))
    for class_label in set(true_labels.values()):
        predictions = [
            row[column]
            for row in results[report]
            if row[1] and true_labels.get(row[0]) == class_label
        ]
        assert np.mean(np.array(predictions) == class_label) >= bar


def test_reports_handle_edge_case_rows(spark, tmp_path, odd_rows):
    documents = [(*row, "xx" if i % 2 else None) for i, row in enumerate(odd_rows)]
    labels = [
        (9003, 1, 1),
        (9003, 0, 0),
        (9004, None, None),
        (None, 1, 1),
        (9000, 1, 0),
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(None, None)]
    )
    row_counts = [
        len(report_rows) for report_rows in run_reports(spark, data_dir).values()
    ]
    assert row_counts == [len(odd_rows)] * 9 + [0]


def test_reports_handle_long_repetitive_documents(spark, tmp_path):
    patterns = ["a", "7", "\n", " ", "a ", "1.", "a@", "+1 ", "中", "="]
    documents = [
        (doc_id, pattern * 100_000, "xx") for doc_id, pattern in enumerate(patterns)
    ]
    labels = [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(len(patterns))]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, "a " * 7)]
    )
    rows_by_report = run_reports(spark, data_dir)
    assert [row[0] for row in rows_by_report.pop(queries.benchmark_leaks)] == [4, 6]
    assert {len(rows) for rows in rows_by_report.values()} == {len(documents)}
    assert all(row[1] == row[2] for row in rows_by_report[queries.repeated_substrings])
    decoded_hashes = [row[3] for row in rows_by_report[queries.token_round_trip]]
    assert decoded_hashes == [sha256(text) for _, text, _ in documents]


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert not any(
        run_reports(
            spark, write_corpus(tmp_path), (corpus_pipeline.run, *REPORTS)
        ).values()
    )


@pytest.mark.parametrize(
    "report",
    [queries.benchmark_leaks, queries.personal_data_spans, queries.rule_verdicts],
)
def test_native_reports_avoid_python_udfs_and_cross_joins(
    spark, data_root, monkeypatch, report
):
    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    plans = []
    original_materialize = corpus.materialize
    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    plans.append(get_physical_plan(report(spark, str(data_root / "sf0.001"))))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_each_pipeline_stage_produces_expected_output(spark, frame, prose, tmp_path):
    make_text = prose.text
    footer = make_text(10)
    question = make_text(20)
    base_text = make_text(200)
    body = make_text(30)
    samples = {
        1: "12 + 34",
        2: None,
        3: f"{make_text(30)}\n{footer}",
        4: f"{footer}\n{body}",
        5: footer,
        6: base_text,
        7: prose.edited(base_text, 1),
        8: f"{make_text(40)} {question}",
        None: make_text(50_000),
    }
    documents = [
        (*sample, "xx" if sample[0] != 3 else None) for sample in samples.items()
    ]
    colliding_columns = (
        "score",
        "row",
        "representative",
        "contaminated",
        "n_dropped",
        "_id",
        "a.b",
    )
    docs_df = frame(corpus.SCHEMAS["documents"], [*documents, documents[5]])
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    data_dir = write_corpus(tmp_path, benchmark=[(1, question)])
    input_columns = docs_df.columns

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = corpus.store(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")][1:]
        )
        assert docs_df.columns == input_columns
    assert ids_by_stage == [
        [3, 4, 5, 6, 6, 7, 8],
        [3, 4, 6, 6, 7, 8],
        [3, 4, 6, 8],
        [3, 4, 6],
    ]
    assert collect_sorted(docs_df)[2] == (
        4,
        body,
        "xx",
        None,
        len(body),
        *["mine"] * len(colliding_columns),
    )
    assert set(collect_sorted(docs_df, "lang")) == {("xx",)}

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    decoded = collect_sorted(
        bpe.decode(tokens_df, bpe.read_ranks(queries.RANK_FILE)), "doc_id", "decoded"
    )
    assert decoded == [
        (doc_id, text.encode())
        for doc_id, text in collect_sorted(docs_df, "doc_id", "text")
    ]
