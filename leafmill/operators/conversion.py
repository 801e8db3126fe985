"""Plan and run Word-to-PDF conversions into a mirrored directory tree."""

import warnings
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from leafmill.formats.docx import convert_text_only
from leafmill.formats.model import ConversionLossWarning, Converter
from leafmill.functions.paths import has_extension, target_path
from leafmill.runtime.balancing import prefilter_by_keys, repartition_files
from leafmill.runtime.tasks import Record, describe_failure, map_records, time_limit
from leafmill.sources.blob_store import BlobStore
from leafmill.sources.files import Folder

WORD_EXTENSIONS = ("doc", "docx")
STATUSES = ("converted", "skipped", "failed")
SECONDS_PER_FILE = 300


def is_word_file(path: Column, root: str) -> Column:
    """Check whether ``path`` is a Word file under ``root``."""
    return path.startswith(root) & has_extension(path, WORD_EXTENSIONS)


def with_targets(files: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Return the Word files under ``source_root`` with ``source_path`` and ``target_path``."""
    return (
        files.filter(is_word_file(col("path"), source_root))
        .withColumn("target_path", target_path("path", source_root, target_root))
        .withColumnRenamed("path", "source_path")
    )


def mark_existing_targets(sources: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``target_existed`` by joining against a file listing, avoiding a lookup per file."""
    existing_targets = existing.select(
        col("path").alias("target_path"), lit(True).alias("present")
    )
    return (
        sources.join(existing_targets, "target_path", "left")
        .withColumn("target_existed", col("present").isNotNull())
        .drop("present")
    )


def pending_conversions(sources: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per missing target, with the first source to try and the source count."""
    return (
        sources.join(
            existing.select(col("path").alias("target_path")), "target_path", "anti"
        )
        .groupBy("target_path")
        .agg(
            F.min("source_path").alias("source_path"),
            min_by("length", "source_path").alias("source_length"),
            count("*").alias("sources"),
        )
    )


def stale_conversions(sources: DataFrame, existing: DataFrame) -> DataFrame:
    """Return sources whose existing target is ``empty`` or ``outdated``, with the ``reason``."""
    targets = existing.select("path", "modification_time", "length").toDF(
        "target_path", "target_time", "target_length"
    )
    is_empty = col("target_length") == 0
    return (
        sources.withColumnRenamed("modification_time", "source_time")
        .select("source_path", "target_path", "source_time")
        .join(targets, "target_path")
        .filter(is_empty | (col("target_time") < col("source_time")))
        .withColumn("reason", when(is_empty, "empty").otherwise("outdated"))
        .drop("target_length")
    )


def attach_pending_content(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``content`` from ``files`` to the sources whose target is missing.

    The content of other files is filtered out at read time, before any shuffle.
    """
    pending = plan.filter(~col("target_existed"))
    contents = prefilter_by_keys(
        files.select("source_path", "content"), pending, "source_path"
    )
    return plan.join(contents, "source_path", "left")


def convert_documents(
    plan: DataFrame,
    source: Folder | None,
    target: Folder,
    converter: Converter = convert_text_only,
    skip_existing: bool = True,
    seconds_per_file: float = SECONDS_PER_FILE,
) -> DataFrame:
    """Write the planned PDFs and return each source's ``status`` and, on failure, its ``error``.

    ``loss`` holds the converter's warnings about omitted content.
    Tasks read the bytes from ``source``, or from the ``content`` column if ``source`` is None.
    Sources that share a target, such as ``a.doc`` and ``a.docx``, go to the same partition and are
    processed in path order; there are at most 24, one per case variant of the extensions.
    Conversion is a side effect of evaluating the result, so materialize it.
    """

    def convert_partition(records: Iterator[Record]) -> Iterator[Record]:
        source_store = source and BlobStore(source.location)
        target_store = BlobStore(target.location)
        last_written = None
        for record in records:
            path = record["source_path"]
            content = record.pop("content", None)
            if skip_existing and (
                record["target_existed"] or record["target_path"] == last_written
            ):
                yield {**record, "status": "skipped"}
                continue
            try:
                if source_store:
                    content = source_store.read(path.removeprefix(source.address))
                with time_limit(seconds_per_file), warnings.catch_warnings(
                    record=True
                ) as caught_warnings:
                    warnings.simplefilter("always", ConversionLossWarning)
                    pdf = _convert_and_validate(
                        converter, content, path.rpartition(".")[2].lower()
                    )
                target_store.write(
                    record["target_path"].removeprefix(target.address), pdf
                )
            except Exception as error:
                yield {**record, "status": "failed", "error": describe_failure(error)}
            else:
                last_written = record["target_path"]
                losses = (
                    str(w.message)
                    for w in caught_warnings
                    if w.category is ConversionLossWarning
                )
                yield {
                    **record,
                    "status": "converted",
                    "loss": "; ".join(losses) or None,
                }

    sorted_plan = repartition_files(plan, "target_path").sortWithinPartitions(
        "target_path", "source_path"
    )
    passthrough_columns = ["source_path", "target_path", "target_existed"]
    return map_records(
        sorted_plan,
        convert_partition,
        "status string, error string, loss string",
        keep=passthrough_columns,
    )


def _convert_and_validate(
    converter: Converter, content: bytes | None, extension: str
) -> bytes:
    if not content:
        raise ValueError("the file has no content")
    pdf = converter(content, extension)
    if not pdf or not pdf.startswith(b"%PDF-"):
        raise ValueError("the converter produced no PDF")
    return pdf
