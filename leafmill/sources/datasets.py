"""Schemas and readers for the input datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

MAX_FILE_AGE = "36500d"

INDEX_ENTRY_SCHEMA = """
    content_id string, text_document_id string, image_document_id string, document_title string,
    content_text string, content_path string, content_embedding array<float>,
    location_metadata struct<page_number: int, bounding_polygons: string>
"""

SCHEMAS = {
    "corpus_lines": "corpus string, chapter_id long, line_no int, line string",
    "stop_words": "word string",
    "stored_files": "path string, modification_time timestamp, length long, content binary",
    "pdf_pages": """
        doc_id string, page_num int, page_text_raw string, page_text_len int, loaded_at timestamp
    """,
    "pdf_images": """
        doc_id string, page_num int, image_id string, image_kind string, image_name string,
        image_mime string, image_bytes binary, width int, height int
    """,
    "index_entries": INDEX_ENTRY_SCHEMA,
    "index_updates": f"update_id long, sent_at timestamp, {INDEX_ENTRY_SCHEMA}",
    "search_queries": """
        query_id long, query_text string, query_embedding array<float>,
        parent_ids array<string>, content_ids array<string>
    """,
    "incident_requests": """
        request_id long, requested_at timestamp, email string, incident_type string,
        subject string, symptom string, urgency string, impact string, category string,
        service string, source string, status string, owner_team string
    """,
    "callback_requests": """
        request_id long, requested_at timestamp, incident_request_id long, phone_number string,
        skill int
    """,
    "service_replies": """
        reply_id long, endpoint string, request_id long, replied_at timestamp, status_code int,
        body string, exception_kind string, exception_message string
    """,
    "field_choices": "field_name string, choice string, skill int",
    "captioned_figures": """
        figure_id long, doc_id string, page_num int, image_kind string, image_bytes binary,
        caption string
    """,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


def stream_dataset(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` using the named dataset's schema.

    Overrides ``maxFileAge``, which by default skips files over a week older than the newest one.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .parquet(input_dir)
    )
