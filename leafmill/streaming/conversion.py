"""Incremental conversion of Word files that converts each target at most once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, when

from leafmill.formats.docx import convert_text_only
from leafmill.formats.model import Converter
from leafmill.operators.conversion import convert_documents, with_targets
from leafmill.sources.files import Folder, mark_existing
from leafmill.sources.warehouse import Warehouse
from leafmill.streaming.runner import for_each_batch

_LEDGER_SCHEMA = """
    source_path string, target_path string, target_existed boolean, status string, error string
"""


def convert_new_files(
    warehouse: Warehouse,
    files: DataFrame,
    source_root: str,
    target: Folder,
    converter: Converter = convert_text_only,
) -> DataFrame:
    """Convert the Word files in a stream of ``(path, length, content)`` and return the ledger.

    The ``conversion_ledger`` table records whether each target existed before conversion starts,
    so a batch replayed after an interruption does not treat its own PDFs as pre-existing.
    """
    ledger = warehouse.keyed_table("conversion_ledger", _LEDGER_SCHEMA, ["source_path"])

    def convert_batch(batch_df: DataFrame) -> None:
        paths = batch_df.select("source_path", "target_path").distinct()
        new_paths = paths.join(ledger.matching(paths), "source_path", "left_anti")
        new_entries = mark_existing(new_paths, target, "target_path", "target_existed")
        ledger.merge(
            new_entries.withColumns({"status": lit("pending"), "error": lit(None)})
        )

        pending = ledger.read().filter(col("status") == "pending")
        conversion_plan = batch_df.dropDuplicates(["source_path"]).join(
            pending.select("source_path", "target_existed"), "source_path"
        )
        ledger.merge(convert_documents(conversion_plan, None, target, converter))

    sources = with_targets(files, source_root, target.address)
    for_each_batch(warehouse, "conversion_ledger", sources, convert_batch)
    return ledger.read()


def target_states(outcomes: DataFrame) -> DataFrame:
    """Return each target's status (``created``, ``existed`` or ``failed``) and source count."""
    status = col("status")
    target_status = (
        when(bool_or(status == "converted"), "created")
        .when(bool_or(status == "skipped"), "existed")
        .otherwise("failed")
    )
    return outcomes.groupBy("target_path").agg(
        target_status.alias("status"), count("*").alias("sources")
    )
