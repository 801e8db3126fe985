"""Planning and checking Word-to-PDF conversion from the ``stored_files`` inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from leafmill.functions.paths import relative_path
from leafmill.operators import conversion
from leafmill.operators.audits import list_folder_entries, run_summary
from leafmill.operators.ranking import preview
from leafmill.plans import site
from leafmill.runtime.scratch import materialize, create_scratch_folder
from leafmill.sources.datasets import read_dataset
from leafmill.sources.files import Folder


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_dataset(spark, data_dir, "stored_files")
    return conversion.with_targets(files, site.OFFICE_ROOT, site.PDF_ROOT)


def _read_target_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_dataset(spark, data_dir, "stored_files")
    return files.filter(col("path").startswith(site.PDF_ROOT))


def pdf_folder_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 files and folders in the PDF root, ordered by name."""
    entries = list_folder_entries(_read_target_files(spark, data_dir), site.PDF_ROOT)
    return preview(entries, ["name"], 25).withColumn(
        "position", col("position").cast("int")
    )


def pending_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing PDF with its source Word file."""
    return conversion.pending_conversions(
        _read_source_files(spark, data_dir), _read_target_files(spark, data_dir)
    )


def stale_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PDFs that are empty or older than their source Word file.

    A run that only converts missing PDFs skips these.
    """
    return conversion.stale_conversions(
        _read_source_files(spark, data_dir), _read_target_files(spark, data_dir)
    )


def conversion_run_summary(
    spark: SparkSession, data_dir: str, max_failed: int = 0
) -> DataFrame:
    """Write the missing PDFs to a scratch folder and check the results per top-level folder."""
    sources = _read_source_files(spark, data_dir)
    flagged_sources = conversion.mark_existing_targets(
        sources.drop("content"), _read_target_files(spark, data_dir)
    )
    plan = conversion.attach_pending_content(materialize(flagged_sources), sources)
    target = Folder(create_scratch_folder(spark), site.PDF_ROOT)
    results = materialize(
        conversion.convert_documents(plan, source=None, target=target)
    )
    folder = regexp_extract(
        relative_path("source_path", site.OFFICE_ROOT), "^([^/]*)/", 1
    )
    return run_summary(
        results.withColumn("folder", folder),
        conversion.STATUSES,
        ["folder"],
        max_failed,
    )
