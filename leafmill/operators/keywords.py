"""BM25 ranking (Robertson and Zaragoza, 2009) over the titles and texts of index entries.

Postings are ``(content_id, length, term, tf)``. Every entry also has a sentinel posting for the
empty term, so the entry count and average length can be computed from the postings alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    lower,
    size,
)

from leafmill.functions.text import extract_terms
from leafmill.operators.ranking import top_hits
from leafmill.runtime.balancing import lookup_join, with_known_size, spread
from leafmill.runtime.scratch import materialize

BM25_K1 = 1.2
BM25_B = 0.75

ALL_ENTRIES_TERM = ""


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize the query texts into distinct ``(query_id, term)`` rows."""
    return (
        queries.select("query_id", explode(extract_terms("query_text")).alias("run"))
        .select("query_id", lower("run").alias("term"))
        .distinct()
    )


def filter_by_query_terms(df: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Keep the rows whose ``term`` is a query term or the ``ALL_ENTRIES_TERM`` sentinel."""
    term = explode(array("term", lit(ALL_ENTRIES_TERM))).alias("term")
    return lookup_join(df, query_terms.select(term).distinct(), "term", "left_semi")


def build_postings(
    entries: DataFrame, query_terms: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build postings for all terms, or only those needed for ``query_terms`` if given.

    Columns listed in ``keep`` are passed through.
    """
    tokens = extract_terms(concat_ws(" ", "document_title", "content_text"))
    entry_cols = ["content_id", *keep]
    occurrences = (
        spread(entries.select(*entry_cols, "document_title", "content_text"))
        .select(*entry_cols, tokens.alias("runs"))
        .withColumn("length", size("runs"))
        .select(
            *entry_cols,
            "length",
            explode(array_append("runs", ALL_ENTRIES_TERM)).alias("run")
        )
        .select(*entry_cols, "length", lower("run").alias("term"))
    )
    if query_terms is not None:
        occurrences = filter_by_query_terms(occurrences, query_terms)
    return occurrences.groupBy(*entry_cols, "length", "term").agg(
        count("*").alias("tf")
    )


def rank_by_bm25(postings: DataFrame, query_terms: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entries per query by BM25 score.

    ``postings`` must cover the query terms and the ``ALL_ENTRIES_TERM`` sentinel.
    """
    postings = materialize(postings)
    is_sentinel = col("term") == ALL_ENTRIES_TERM
    num_entries = postings.filter(is_sentinel).agg(count("*")).scalar()
    mean_length = postings.filter(is_sentinel).agg(avg("length")).scalar()

    doc_freq, tf = col("count"), col("tf")
    idf = log(1 + (num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    weighted_terms = query_terms.join(postings.groupBy("term").count(), "term").select(
        "query_id", "term", idf.alias("idf")
    )
    saturation = tf + BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    scored = (
        lookup_join(
            postings.filter(~is_sentinel), with_known_size(weighted_terms), "term"
        )
        .withColumn("gain", col("idf") * (BM25_K1 + 1) * tf / saturation)
        .groupBy("query_id", "content_id")
        .agg(F.sum("gain").alias("score"))
    )
    return top_hits(scored, k)
