"""Word statistics over ``corpus_lines``.

Lines are tokenized by removing punctuation, lowercasing and splitting on the space character.
Rows are not deduplicated. The ``stop_words`` are excluded unless a query states otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, xxhash64

from leafmill.functions.text import clean_words, word_pieces
from leafmill.operators import weighting, words
from leafmill.operators.overlap import vocabulary_overlap
from leafmill.operators.ranking import sample_rows, slice_rows
from leafmill.runtime.balancing import spread
from leafmill.runtime.scratch import materialize
from leafmill.sources.datasets import read_dataset


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "corpus_lines")


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stop_words")


def _content_word_counts(
    spark: SparkSession, data_dir: str, by: str = "corpus"
) -> DataFrame:
    """Count word frequencies per corpus or chapter, excluding stop words."""
    return words.count_words(
        _read_lines(spark, data_dir), _read_stop_words(spark, data_dir), by
    )


def _chapter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_content_word_counts(spark, data_dir, "chapter_id"))


def _read_lines_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines with ``place``, a hash of their file position that distinguishes duplicates."""
    position_hash = xxhash64(
        "chapter_id", "line_no", "_metadata.file_name", "_metadata.row_index"
    )
    return _read_lines(spark, data_dir).withColumn("place", position_hash)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every line and remove punctuation."""
    return (
        _read_lines(spark, data_dir)
        .withColumn("clean_line", clean_words("line"))
        .drop("line")
    )


def line_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines 41 to 59 (zero-based) of each corpus to spot-check the cleaning."""
    lines_df = slice_rows(
        _read_lines(spark, data_dir), ["chapter_id", "line_no"], 41, 60, by=["corpus"]
    )
    return lines_df.withColumn("clean_line", clean_words("line")).drop("line")


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1-in-5,000 sample of raw lines."""
    return sample_rows(
        _read_lines_with_position(spark, data_dir), 0.0002, 80, ["place"]
    ).drop("place")


def sample_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1-in-100,000 token sample, including empty tokens and stop words."""
    tokens_df = spread(_read_lines_with_position(spark, data_dir)).select(
        "*", posexplode(word_pieces("line")).alias("word_no", "word")
    )
    return sample_rows(tokens_df, 0.00001, 90, ["place", "word_no"]).drop(
        "line", "place"
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word frequencies per corpus, flagging stop words instead of removing them."""
    counts_df = words.count_words(_read_lines(spark, data_dir))
    return words.mark_stop_words(counts_df, _read_stop_words(spark, data_dir))


def top_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each corpus."""
    return words.top_words(_content_word_counts(spark, data_dir))


def top_words_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words across all corpora, including stop words."""
    return words.top_words_overall(words.count_words(_read_lines(spark, data_dir)))


def corpus_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare corpora by line count, vocabulary size, word count and mean word frequency."""
    line_counts_df = words.line_count(_read_lines(spark, data_dir))
    return words.compare_corpora(line_counts_df, _content_word_counts(spark, data_dir))


def log_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word frequency histogram with ten logarithmic bins for each corpus."""
    return words.log_frequency_histogram(_content_word_counts(spark, data_dir))


def rare_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each corpus's vocabulary that occurs fewer than five times."""
    return words.rare_word_share(
        _read_lines(spark, data_dir), _content_word_counts(spark, data_dir)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size and mean word frequency per corpus without a frequency table."""
    return words.estimate_vocabulary(
        _read_lines(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.5% of a corpus, using constant memory."""
    return words.estimate_frequent_words(
        _read_lines(spark, data_dir), _read_stop_words(spark, data_dir)
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's frequency in each chapter, normalized by the chapter's word count."""
    return weighting.term_frequency(
        _chapter_counts(spark, data_dir), "chapter_id"
    ).select(
        "chapter_id",
        "word",
        col("frequency").alias("occurrences"),
        col("total_words").alias("chapter_words"),
        "tf",
    )


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's inverse document frequency, treating chapters as documents."""
    weights_df = weighting.inverse_document_frequency(
        _chapter_counts(spark, data_dir), "chapter_id"
    )
    return weights_df.withColumnRenamed("documents", "chapters")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of every word in every chapter."""
    return weighting.tf_idf(_chapter_counts(spark, data_dir), "chapter_id").select(
        "chapter_id", "word", col("frequency").alias("occurrences"), "tf_idf"
    )


def chapter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words by TF-IDF weight in each chapter."""
    keywords_df = weighting.extract_keywords(
        _chapter_counts(spark, data_dir), "chapter_id", k=5
    )
    return keywords_df.select("chapter_id", "rank", "word", "tf_idf")


def corpus_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by TF-IDF weight in each corpus, treating corpora as documents."""
    counts_df = materialize(_content_word_counts(spark, data_dir))
    return weighting.extract_keywords(counts_df, "corpus", k=10).select(
        "corpus",
        "rank",
        "word",
        "frequency",
        col("documents").alias("corpora"),
        col("tf_idf").alias("score"),
    )


def corpus_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of corpora by vocabulary overlap and cosine similarity of word counts."""
    return vocabulary_overlap(materialize(_content_word_counts(spark, data_dir)))
