"""Build a report comparing word statistics across corpora of text files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafmill.operators import words
from leafmill.sources.files import read_lines
from leafmill.sources.warehouse import Warehouse


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's default stop words for a language as a DataFrame with a ``word`` column."""
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame(pa.table({"word": stop_words}))


def build_word_report(
    warehouse: Warehouse,
    text_files: str | Sequence[str],
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Count the words in each corpus once, write the statistics and return the summary.

    Writes ``word_frequencies``, ``top_words_with_stop_words``, ``top_words``,
    ``log_frequency_histogram`` and ``corpus_summary``. The last three exclude stop words.
    """
    if stop_words is None:
        stop_words = default_stop_words(warehouse.spark)
    line_counts, word_counts = words.count_lines_and_words(
        read_lines(warehouse.spark, text_files)
    )
    all_words = words.mark_stop_words(word_counts, stop_words)
    content_words = all_words.filter(~col("is_stop_word"))
    warehouse.overwrite_all(
        word_frequencies=all_words,
        top_words_with_stop_words=words.top_words(word_counts),
        top_words=words.top_words(content_words),
        log_frequency_histogram=words.log_frequency_histogram(content_words),
        corpus_summary=words.compare_corpora(line_counts, content_words),
    )
    return warehouse.read("corpus_summary")
