"""TF-IDF weights for a frequency table ``(by, word, frequency)``; ``by`` is the document key.

The table is read several times, so pass a stored or materialized one. Document totals and word
weights are aggregated and joined back; a window would put a whole document in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, log

from leafmill.operators.ranking import order_by_score_desc, top_k
from leafmill.runtime.balancing import lookup_join, with_known_size

_WEIGHT_DECIMALS = 9


def term_frequency(counts: DataFrame, by: str) -> DataFrame:
    """Add each document's ``total_words`` and each word's relative frequency, ``tf``."""
    totals = with_known_size(
        counts.groupBy(by).agg(F.sum("frequency").alias("total_words"))
    )
    return lookup_join(counts, totals, by).withColumn(
        "tf", col("frequency") / col("total_words")
    )


def inverse_document_frequency(counts: DataFrame, by: str) -> DataFrame:
    """Return ``(word, documents, idf)``, with unsmoothed idf = ln(total documents / documents)."""
    total_documents = counts.agg(count_distinct(by)).scalar()
    return (
        counts.groupBy("word")
        .agg(count("*").alias("documents"))
        .withColumn("idf", log(total_documents / col("documents")))
    )


def tf_idf(counts: DataFrame, by: str) -> DataFrame:
    """Add ``tf``, ``idf`` and their product ``tf_idf``."""
    idf = with_known_size(inverse_document_frequency(counts, by))
    weighted = lookup_join(term_frequency(counts, by), idf, "word", census=counts)
    return weighted.withColumn("tf_idf", col("tf") * col("idf"))


def extract_keywords(counts: DataFrame, by: str, k: int) -> DataFrame:
    """Return the top ``k`` words of each document, ranked by ``tf_idf``."""
    return top_k(
        tf_idf(counts, by),
        [by],
        order_by_score_desc("tf_idf", "word", _WEIGHT_DECIMALS),
        k,
    )
