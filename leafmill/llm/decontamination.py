"""Finding benchmark items inside documents, with built-in functions only.

MinHash signatures of one length cannot find a short item in a long document, because their
Jaccard similarity is near zero. Here the length of a signature follows the size of its set:

- Items are partitioned by size. Each partition has its own signature length: the least number of
  smallest shingle hashes of which a containing document must hold some.
- A document's signature is its smallest hashes, up to the ceiling of the partitions whose items
  it is large enough to contain.

No match is missed. Pairs whose signatures agree enough are verified on the shingles' words.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from leafmill.llm.corpus import (
    KEY,
    document_key,
    store,
    sanitized_text,
    join_document_results,
)
from leafmill.llm.expressions import (
    empty,
    to_exact_fraction,
    index_range,
    meets_threshold,
)
from leafmill.runtime.balancing import lookup_join, prefilter_by_keys
from leafmill.runtime.scratch import release

# Runs of letters and digits; in the scripts that are written without spaces, single characters.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"

_MIN_SIGNATURE_MATCHES = 2


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Every pair of a document and a benchmark item (``item_id``, ``text``) that it contains.

    Case, punctuation and spacing are ignored. A document contains an item if it holds at least
    ``threshold`` of the item's distinct shingles, anywhere. A text with fewer than
    ``shingle_words`` words is a single shingle, so such an item matches only a document of the
    same words. A text without words matches nothing. Repeated rows give one pair.

    Returns ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and ``containment``.
    """
    return _find_matches(
        documents, benchmark, shingle_words, to_exact_fraction(threshold)
    ).drop(*KEY)


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``contaminated`` and the sorted ``item_ids`` that ``find_benchmark_items`` finds."""
    matches = _find_matches(
        documents, benchmark, shingle_words, to_exact_fraction(threshold)
    )
    findings = store(
        matches.groupBy(KEY).agg(sort_array(collect_set("item_id")).alias("ids"))
    )
    release(matches)

    def results(found: Column) -> dict[str, Column]:
        ids = coalesce(found["ids"], empty("long"))
        return {"contaminated": found.isNotNull(), "item_ids": ids}

    return join_document_results(documents, findings, results)


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, width: int, share: Fraction
) -> DataFrame:
    items = benchmark.select(
        "item_id", xxhash64("item_id", "text").alias("item"), "text"
    )
    item_shingles = store(_build_item_shingles(items, width, share))
    signatures = item_shingles.filter(col("place") <= col("length"))
    texts = documents.select(*document_key(), "doc_id", "text")

    own_signatures = _explode_shingles(texts, width).filter(
        col("hash") <= _max_signature_hash(signatures)
    )
    hits = store(
        prefilter_by_keys(own_signatures, signatures, "hash")
        .select(*KEY, "room", "hash")
        .distinct()
    )
    candidates = store(
        lookup_join(
            hits, signatures.select("hash", "item", "needed", "agreements"), "hash"
        )
        .filter(col("room") >= col("needed"))
        .groupBy(*KEY, "item", "agreements")
        .count()
        .filter(col("count") >= col("agreements"))
        .select(*KEY, "item")
    )
    matches = store(_verify_candidates(texts, candidates, item_shingles, width, share))
    release(item_shingles, hits, candidates)
    return matches


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """A row per position in each text: the ``shingle``, its ``hash`` and the text's ``room``."""
    words, count = col("words"), F.size("words")
    parts = [get(words, col("start") + offset) for offset in range(width)]
    return (
        texts.withColumn(
            "words", regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0)
        )
        .withColumn("room", greatest(count - width + 1, least(count, lit(1))))
        .withColumn("start", explode(index_range(col("room"))))
        .withColumns({"shingle": concat_ws(" ", *parts), "hash": xxhash64(*parts)})
        .drop("text", "words", "start")
    )


def _build_item_shingles(items: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Each item's distinct shingles by ``place`` in hash order, and the terms of its partition.

    The first ``length`` are its signature. A containing document holds ``needed`` of all, and
    therefore at least ``agreements`` of those.
    """

    def may_lack(size: Column) -> Column:
        return floor(size * (share.denominator - share.numerator) / share.denominator)

    size = col("size")
    of_item = Window.partitionBy("item")
    largest = floor(F.pow(2, col("partition") / 2))
    return (
        _explode_shingles(items, width)
        .drop("room")
        .distinct()
        .withColumn("place", row_number().over(of_item.orderBy("hash")))
        .withColumn("size", F.count("*").over(of_item))
        .withColumn("partition", ceil(2 * log2(size)))
        .withColumn("length", least(size, may_lack(largest) + _MIN_SIGNATURE_MATCHES))
        .withColumn("needed", size - may_lack(size))
        .withColumn("agreements", col("length") - may_lack(size))
    )


def _max_signature_hash(signatures: DataFrame) -> Column:
    """The largest hash in any partition with an item that fits into a document's ``room``.

    There are two partitions for each doubling of the size, so at most 63.
    """
    partitions = (
        signatures.groupBy("partition").agg(F.max("hash"), F.min("needed")).collect()
    )
    fitting = [
        when(col("room") >= needed, highest) for _, highest, needed in partitions
    ]
    return reduce(greatest, fitting, lit(None).cast("long"))


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    item_shingles: DataFrame,
    width: int,
    share: Fraction,
) -> DataFrame:
    """Count the shingles that each candidate pair shares. A document is split into them once."""
    suspected = _explode_shingles(
        prefilter_by_keys(texts, candidates, "_version"), width
    )
    held = prefilter_by_keys(suspected, item_shingles, "hash").select(
        *KEY, "doc_id", "shingle"
    )
    wanted = lookup_join(
        candidates, item_shingles.select("item", "item_id", "size", "shingle"), "item"
    )
    return (
        wanted.join(held.dropDuplicates([*KEY, "shingle"]), [*KEY, "shingle"])
        .groupBy(
            *KEY, "doc_id", "item_id", "item", col("size").alias("n_item_shingles")
        )
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_threshold(col("n_shared"), share, col("n_item_shingles")))
        .withColumn("containment", col("n_shared") / col("n_item_shingles"))
        .drop("item")
    )
