"""Incrementally update the gold chunk table as pages are re-extracted."""

from pyspark.sql import DataFrame

from leafmill.operators.layers import chunk_pages, current_pages
from leafmill.runtime.scratch import materialize
from leafmill.runtime.session import run_concurrently
from leafmill.sources.warehouse import Warehouse

_PAGE_KEY = ["doc_id", "page_num"]
_PAGES_SCHEMA = "doc_id string, page_num int, loaded_at timestamp, page_text_raw string"
_CHUNKS_SCHEMA = """
    id string, doc_id string, page_num int, chunk_index int, content string, loaded_at timestamp
"""


def merge_page_load(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a batch of pages into ``gold_pdf_current_chunks`` and return the updated table.

    Only chunks for pages in the batch are written. Their source text is tracked in
    ``silver_pdf_current_pages``, so batches can be replayed or arrive out of order, and stale,
    late-arriving text cannot restore a page that is now blank. If interrupted, rerun the batch.
    """
    pages = warehouse.keyed_table("silver_pdf_current_pages", _PAGES_SCHEMA, _PAGE_KEY)
    chunks = warehouse.keyed_table("gold_pdf_current_chunks", _CHUNKS_SCHEMA, ["id"])

    existing = pages.matching(batch)
    latest_pages = materialize(
        current_pages(existing.unionByName(batch.select(existing.columns)))
    )
    stale_chunks = chunks.matching(latest_pages, on=_PAGE_KEY)
    run_concurrently(
        warehouse.spark,
        lambda: pages.merge(latest_pages),
        lambda: chunks.merge(
            chunk_pages(latest_pages, "page_text_raw"), deletes=stale_chunks
        ),
    )
    return chunks.read()
