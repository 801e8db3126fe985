"""Predefined report queries, each applying one operator to all documents in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from leafmill.llm import bpe
from leafmill.llm.corpus import read_table, sanitized_text
from leafmill.llm.decontamination import find_benchmark_items
from leafmill.llm.jaccard_join import link_similar_documents
from leafmill.llm.language import fit_language_model
from leafmill.llm.line_dedup import remove_repeated_lines
from leafmill.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from leafmill.llm.quality_classifier import fit_quality_model
from leafmill.llm.quality_rules import apply_quality_rules
from leafmill.llm.substring_dedup import remove_repeated_substrings
from leafmill.llm.toxicity import fit_toxicity_model
from leafmill.runtime.balancing import spread

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs sharing at least 80% of the item's 5-word shingles."""
    return find_benchmark_items(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication results, keeping lines found in 3+ documents only in the latest."""
    deduped = remove_repeated_lines(
        _read_documents(spark, data_dir), 20, min_documents=3, keep="last"
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256_column(sanitized_text(), "kept")
    )


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 20% of the labels."""
    documents = _read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        *_prediction_columns(held_out, 0.5), "passages"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(RANK_FILE)
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), ranks), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256_column(array_join(col("token_ids").cast("array<string>"), ","), "ids"),
        _sha256_column(col("decoded"), "decoded"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end`` and counts of the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256_column(format_spans(filter_spans(*base_kinds)), "base"),
        format_spans(col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality and boilerplate rules."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    components = link_similar_documents(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = fit_language_model(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using only positive labels, with 20% of them held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    trusted = read_table(spark, data_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    return (
        fit_quality_model(documents, trusted)
        .score(documents)
        .select(*_prediction_columns(held_out, 0.3))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing duplicate substrings of at least 400 bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256_column(col("kept_bytes"), "kept"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null IDs get a null fold and are never trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _sha256_column(value: Column, name: str) -> Column:
    return sha2(value, 256).alias(f"{name}_sha256")
