"""Tests for word statistics with no exact SQL equivalent, and for the text file report job."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from leafmill import cli
from leafmill.jobs.word_report import build_word_report
from leafmill.operators import words
from leafmill.operators.overlap import vocabulary_overlap
from leafmill.plans import words as queries
from leafmill.plans.words_sql import CORPUS_VOCABULARY_OVERLAP, TOP_WORDS_PER_CORPUS
from leafmill.runtime.scratch import materialize
from tests.building import write_tree
from tests.comparing import assert_same_rows, collect_sorted, run_sql


def test_word_report_writes_all_statistics(warehouse, tmp_path):
    texts = {"pets.txt": b"The cat, the CAT\n\nand a dog.\n", "void.txt": b"of the\n"}
    summary = build_word_report(warehouse, write_tree(tmp_path / "texts", texts))
    assert collect_sorted(summary) == [("pets", 3, 2, 3, 1.5), ("void", 1, 0, 0, None)]
    assert collect_sorted(warehouse.read("top_words")) == [
        ("pets", 1, "cat", 2),
        ("pets", 2, "dog", 1),
    ]
    assert ("pets", 2, "the", 2) in collect_sorted(
        warehouse.read("top_words_with_stop_words")
    )
    assert warehouse.read("word_frequencies").count() == 7
    assert warehouse.read("log_frequency_histogram").count() == 10


def test_histogram_edges(frame):
    counts = frame("corpus string, frequency long", [("c", n) for n in (1, 1, 10, 100)])
    bins = collect_sorted(words.log_frequency_histogram(counts), "bin", "words")
    assert bins == list(enumerate([2, 0, 0, 0, 0, 1, 0, 0, 0, 1]))


def test_vocabulary_overlap_is_independent_of_block_size(spark, data_root, monkeypatch):
    monkeypatch.setattr("leafmill.operators.overlap._ROWS_PER_BLOCK", 2000)
    data_dir = str(data_root / "sf0.001")
    unfiltered_counts = queries.word_counts(spark, data_dir)
    counts = materialize(
        unfiltered_counts.filter("NOT is_stop_word").drop("is_stop_word")
    )
    overlap = vocabulary_overlap(counts, corpora_per_band=4)
    assert_same_rows(overlap.toArrow(), run_sql(CORPUS_VOCABULARY_OVERLAP, data_dir))


def test_sketches_stay_within_error_bounds_on_large_vocabulary(spark, frame):
    bucket = col("id") % 1000
    line = (
        when(bucket < 300, "hot the")
        .when(bucket < 305, "just")
        .when((bucket < 309) & (col("id") > 1000), "almost")
        .otherwise(col("id").cast("string"))
    )
    lines = spark.range(300_000).select(lit("big").alias("corpus"), line.alias("line"))
    lines = lines.union(
        frame("corpus string, line string", [("mute", "the"), ("mute", None)])
    )
    stop_words = frame("stop_words", [("the",)])

    large_corpus_stats, empty_corpus_stats = collect_sorted(
        words.estimate_vocabulary(lines, stop_words)
    )
    assert large_corpus_stats[:3] == ("big", 300_000, pytest.approx(207_307, rel=0.03))
    assert empty_corpus_stats == ("mute", 0, 0, None)
    assert collect_sorted(words.estimate_frequent_words(lines, stop_words)) == [
        ("big", "hot", pytest.approx(90_000, abs=300), 300_000),
        ("big", "just", pytest.approx(1_500, abs=300), 300_000),
    ]


def test_duplicate_rows_are_sampled_independently(spark, tmp_path, settings):
    duplicates = spark.range(0, 500_000, 1, 2).selectExpr(
        "'c' AS corpus",
        "1L AS chapter_id",
        "0 AS line_no",
        "'A,  b c d e f g h i' AS line",
    )
    duplicates.write.parquet(str(tmp_path / "corpus_lines.parquet"))
    sampled_lines = collect_sorted(queries.sample_lines(spark, str(tmp_path)))
    sampled_words = collect_sorted(
        queries.sample_words(spark, str(tmp_path)), "word_no", "word"
    )
    assert len(sampled_lines) == pytest.approx(100, abs=5 * math.sqrt(100))
    assert len(sampled_words) == pytest.approx(50, abs=5 * math.sqrt(50))
    assert set(sampled_words) <= set(enumerate("a  b c d e f g h i".split(" ")))

    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert (
        collect_sorted(queries.sample_words(spark, str(tmp_path)), "word_no", "word")
        == sampled_words
    )


def test_cli_query_defaults_to_top_words(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = str(data_root / "sf0.001")
    output = str(tmp_path / "result")
    cli.main(["query", data_dir, "--output", output])
    assert_same_rows(
        spark.read.parquet(output).toArrow(), run_sql(TOP_WORDS_PER_CORPUS, data_dir)
    )
