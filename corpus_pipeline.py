"""Training corpus preprocessing pipeline, from raw documents to token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory. All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from leafmill.llm import bpe
from leafmill.llm.corpus import read_table, store
from leafmill.llm.decontamination import mark_contaminated
from leafmill.llm.jaccard_join import link_similar_documents
from leafmill.llm.language import UNDETERMINED, fit_language_model
from leafmill.llm.line_dedup import remove_repeated_lines
from leafmill.llm.queries import RANK_FILE
from leafmill.runtime.balancing import spread
from leafmill.runtime.scratch import release

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill null ``lang``.

    The model is trained on ``docs``. If ``lang`` is always null, only the letter filter applies.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    confident_df = model.predict(_pack_columns(docs)).filter(is_confident)
    return _unpack_columns(confident_df, lang=coalesce("row.lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents, keeping the first, and drop documents left blank."""
    deduped_df = remove_repeated_lines(
        _pack_columns(docs), min_documents=3, keep="first"
    )
    filtered_df = deduped_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return _unpack_columns(filtered_df, n_chars=length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document ID."""
    representatives_df = link_similar_documents(_pack_columns(docs)).filter(
        "representative"
    )
    return _unpack_columns(representatives_df.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = mark_contaminated(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids`` and the token count, ``n_tokens``."""
    encoded_df = bpe.encode(spread(docs), bpe.read_ranks(RANK_FILE))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the original columns in a ``row`` struct so operator output cannot overwrite them."""
    row = struct("*").withField("text", lit(""))
    return spread(docs).select("doc_id", "text", row.alias("row"))


def _unpack_columns(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    row = col("row")
    names = packed_df.schema["row"].dataType.names
    overrides["text"] = col("text")
    return packed_df.select(
        [overrides.get(name, row[name]).alias(name) for name in names]
    )
