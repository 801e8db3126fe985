"""Convert Word files to PDFs, mirroring the source directory structure."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafmill.formats.docx import convert_text_only
from leafmill.formats.model import Converter
from leafmill.functions.paths import file_extension, relative_path
from leafmill.jobs.documents import DocumentSettings, process_pdfs, store_pdfs
from leafmill.operators import conversion
from leafmill.operators.audits import run_summary
from leafmill.runtime.session import run_concurrently
from leafmill.sources.files import Folder, list_files, read_contents
from leafmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def list_word_files(spark: SparkSession, source: Folder) -> DataFrame:
    """List all ``.doc`` and ``.docx`` files with their ``relative_path`` and ``extension``."""
    return (
        list_files(spark, source, conversion.WORD_EXTENSIONS)
        .withColumn("relative_path", relative_path("path", source.address))
        .withColumn("extension", file_extension("path"))
    )


def convert_word_files(
    warehouse: Warehouse,
    source: Folder,
    target: Folder,
    converter: Converter = convert_text_only,
    skip_existing: bool = True,
    seconds_per_file: float = conversion.SECONDS_PER_FILE,
) -> DataFrame:
    """Convert Word files, optionally skipping existing PDFs, and return each file's outcome.

    Failures are isolated per file. PDFs are written atomically, so the target directory acts as a
    checkpoint and a restart converts only the missing files. Writes the ``conversion_outcomes``
    table, which includes each file's ``loss``, and the ``conversion_summary`` table.
    """
    spark = warehouse.spark
    word_files, existing_pdfs = run_concurrently(
        spark,
        lambda: list_word_files(spark, source).select("path", "length"),
        lambda: list_files(spark, target, ["pdf"], missing_ok=True),
    )
    sources = conversion.with_targets(word_files, source.address, target.address)
    plan = conversion.mark_existing_targets(sources, existing_pdfs)
    outcomes = warehouse.overwrite(
        "conversion_outcomes",
        conversion.convert_documents(
            plan, source, target, converter, skip_existing, seconds_per_file
        ),
    )
    summary = warehouse.overwrite(
        "conversion_summary", run_summary(outcomes, conversion.STATUSES)
    )
    log.info("conversion finished: %s", summary.first().asDict())
    return outcomes


def process_word_folder(
    warehouse: Warehouse,
    source: Folder,
    target: Folder,
    settings: DocumentSettings,
    converter: Converter = convert_text_only,
) -> DataFrame:
    """Convert Word files that have no PDF, then process every Word file's PDF into unified items.

    Previously converted PDFs are included, so a restart produces the same items as a clean run.
    """
    outcomes = convert_word_files(warehouse, source, target, converter)
    target_paths = outcomes.select(col("target_path").alias("path"))
    listing = list_files(warehouse.spark, target, ["pdf"], missing_ok=True)
    pdfs = listing.filter(col("length") > 0).join(target_paths, "path", "left_semi")
    return process_pdfs(
        warehouse, store_pdfs(warehouse, read_contents(pdfs, target)), settings
    )
