"""Word counts and derived statistics.

``by`` names the column that groups lines: a corpus, a chapter or a document. A frequency table
has the columns ``(by, word, frequency)``. Counting uses partial aggregation, so neither common
words nor large groups cause skew.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    log10,
    lower,
    posexplode,
    try_divide,
    when,
)

from leafmill.functions.text import extract_terms, word_pieces
from leafmill.operators.ranking import top_k
from leafmill.runtime.balancing import lookup_join, with_known_size, spread
from leafmill.runtime.scratch import materialize

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14


def tokenize(
    lines: DataFrame, by: str = "corpus", any_script: bool = False
) -> DataFrame:
    """Return a ``(by, word)`` row for every word occurrence in the ``line`` column."""
    word = explode(word_pieces("line", any_script)).alias("word")
    return spread(lines.select(by, "line")).select(by, word).filter(col("word") != "")


def remove_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``word`` exactly matches a stop word."""
    stop_list = with_known_size(stop_words.select("word"))
    return lookup_join(words, stop_list, "word", "left_anti").select(words.columns)


def mark_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add an ``is_stop_word`` flag."""
    stop_list = with_known_size(
        stop_words.select("word", lit(True).alias("listed")).distinct()
    )
    return lookup_join(words, stop_list, "word", "left").select(
        *words.columns, col("listed").isNotNull().alias("is_stop_word")
    )


def count_words(
    lines: DataFrame,
    stop_words: DataFrame | None = None,
    by: str = "corpus",
    any_script: bool = False,
) -> DataFrame:
    """Build a frequency table from ``lines``, excluding ``stop_words`` if given."""
    return _aggregate_word_counts(tokenize(lines, by, any_script), by, stop_words)


def count_terms(
    rows: DataFrame, by: str, text_col: str, stop_words: DataFrame | None = None
) -> DataFrame:
    """Like ``count_words``, but count search terms: runs of letters and digits."""
    terms = (
        spread(rows.select(by, text_col))
        .select(by, explode(extract_terms(text_col)).alias("run"))
        .select(by, lower("run").alias("word"))
    )
    return _aggregate_word_counts(terms, by, stop_words)


def _aggregate_word_counts(
    words: DataFrame, by: str, stop_words: DataFrame | None
) -> DataFrame:
    if stop_words is not None:
        words = remove_stop_words(words, stop_words)
    return words.groupBy(by, "word").agg(count("*").alias("frequency"))


def top_words(counts: DataFrame, by: str = "corpus", k: int = 10) -> DataFrame:
    """Return each group's ``k`` most frequent words, breaking ties lexicographically."""
    ranked = top_k(counts, [by], [desc("frequency"), "word"], k)
    return ranked.select(by, "rank", "word", "frequency")


def top_words_overall(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words overall and the number of corpora containing each."""
    totals = counts.groupBy("word").agg(
        F.sum("frequency").alias("frequency"), count("*").alias("corpora")
    )
    ranked = top_k(totals, [], [desc("frequency"), "word"], k)
    return ranked.select("rank", "word", "frequency", "corpora")


def line_count(lines: DataFrame, by: str = "corpus") -> DataFrame:
    """Count lines per group, including blank lines."""
    return lines.groupBy(by).agg(count("*").alias("line_count"))


def count_lines_and_words(
    lines: DataFrame, by: str = "corpus"
) -> tuple[DataFrame, DataFrame]:
    """Compute ``line_count`` and ``count_words`` in one scan; an empty token marks each line."""
    with_sentinel = array_append(array_remove(word_pieces("line"), ""), "")
    tokens = spread(lines.select(by, "line")).select(
        by, explode(with_sentinel).alias("word")
    )
    counts = materialize(_aggregate_word_counts(tokens, by, None))
    is_line = col("word") == ""
    return counts.filter(is_line).drop("word").toDF(by, "line_count"), counts.filter(
        ~is_line
    )


def word_totals(counts: DataFrame, by: str = "corpus") -> DataFrame:
    """Compute the vocabulary size, total word count and mean word frequency per group."""
    return counts.groupBy(by).agg(
        count("*").alias("vocabulary_size"),
        F.sum("frequency").alias("total_words"),
        (F.sum("frequency") / count("*")).alias("mean_frequency"),
    )


def compare_corpora(
    line_counts: DataFrame, counts: DataFrame, by: str = "corpus"
) -> DataFrame:
    """Join ``line_count`` with ``word_totals``, keeping groups that have no words."""
    summary = line_counts.join(word_totals(counts, by), by, "left")
    return summary.fillna(0, ["vocabulary_size", "total_words"])


def rare_word_share(
    lines: DataFrame, counts: DataFrame, by: str = "corpus", threshold: int = 5
) -> DataFrame:
    """Compute the share of distinct words with frequency below ``threshold`` per ``lines`` group."""
    vocabulary = counts.groupBy(by).agg(
        count("*").alias("vocabulary_size"),
        count_if(col("frequency") < threshold).alias("rare_words"),
    )
    return (
        lines.select(by)
        .distinct()
        .join(vocabulary, by, "left")
        .fillna(0, ["vocabulary_size", "rare_words"])
        .withColumn("rare_share", try_divide("rare_words", "vocabulary_size"))
    )


def log_frequency_histogram(
    counts: DataFrame, by: str = "corpus", bins: int = 10
) -> DataFrame:
    """Count distinct words in equal-width bins of log10(frequency) over each group's range.

    The last bin is closed, and a single-value range is widened by 0.5 on each side. Words are first
    aggregated by frequency; T occurrences yield at most sqrt(2T) distinct frequencies.
    """
    frequency_counts = counts.groupBy(by, "frequency").agg(count("*").alias("words"))
    log_freq = log10("frequency")
    window = Window.partitionBy(by)
    log_min = F.min(log_freq).over(window)
    log_max = F.max(log_freq).over(window)
    margin = when(log_min == log_max, 0.5).otherwise(0.0)
    with_bounds = frequency_counts.withColumns(
        {"low": log_min - margin, "high": log_max + margin}
    )

    low = col("low")
    span = col("high") - col("low")
    # The epsilon stops a value exactly on a bin edge from rounding into the bin below.
    binned = with_bounds.withColumn(
        "bin", least(floor(bins * (log_freq - low) / span + 1e-9), lit(bins - 1))
    )
    bin_counts = [
        F.sum(when(col("bin") == n, col("words")).otherwise(0)) for n in range(bins)
    ]
    return (
        binned.groupBy(by, "low", "high")
        .agg(array(*bin_counts).alias("heights"))
        .select(by, "low", "high", posexplode("heights").alias("bin", "words"))
        .select(
            by,
            "bin",
            (low + span * col("bin") / bins).alias("bin_low"),
            (low + span * (col("bin") + 1) / bins).alias("bin_high"),
            "words",
        )
    )


def estimate_vocabulary(
    lines: DataFrame, stop_words: DataFrame, by: str = "corpus"
) -> DataFrame:
    """Estimate ``word_totals`` with HyperLogLog; tasks shuffle 8 kB per group instead of words."""
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("word", _SKETCH_REGISTER_BITS))
    totals = (
        remove_stop_words(tokenize(lines, by), stop_words)
        .groupBy(by)
        .agg(
            count("*").alias("total_words"),
            approx_distinct.alias("vocabulary_estimate"),
        )
    )
    return (
        lines.select(by)
        .distinct()
        .join(totals, by, "left")
        .fillna(0, ["total_words", "vocabulary_estimate"])
        .withColumn(
            "mean_frequency_estimate", try_divide("total_words", "vocabulary_estimate")
        )
    )


def estimate_frequent_words(
    lines: DataFrame,
    stop_words: DataFrame,
    by: str = "corpus",
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find words that make up at least ``min_share`` of their group, using a fixed-size sketch.

    No word below ``min_share - max_error`` is reported. A frequent-items sketch with m counters is
    off by at most 3.5 / m of the total, so m is sized for half of ``max_error`` and the cutoff is
    ``min_share - max_error / 2``.
    """
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_items = math.ceil(1 / (min_share - max_error))
    heavy_hitters = call_function(
        "approx_top_k", col("word"), lit(max_items), lit(num_counters)
    )
    return (
        remove_stop_words(tokenize(lines, by), stop_words)
        .groupBy(by)
        .agg(heavy_hitters.alias("leaders"), count("*").alias("total_words"))
        .select(
            by, inline("leaders").alias("word", "frequency_estimate"), "total_words"
        )
        .filter(
            col("frequency_estimate")
            >= (min_share - max_error / 2) * col("total_words")
        )
    )
