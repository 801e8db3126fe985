"""Incremental word counts over a stream of lines."""

from pyspark.sql import DataFrame

from leafmill.operators.words import count_words
from leafmill.sources.warehouse import Warehouse
from leafmill.streaming.runner import upsert_streaming_aggregate


def update_word_counts(
    warehouse: Warehouse, lines: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Update ``live_word_frequencies`` with word counts from new lines and return the table."""
    counts = count_words(lines, stop_words)
    return upsert_streaming_aggregate(
        warehouse, "live_word_frequencies", counts, ["corpus", "word"]
    ).read()
