"""Streaming updates to the search index."""

from pyspark.sql import DataFrame

from leafmill.jobs.search_index import SearchIndex
from leafmill.sources.warehouse import Warehouse
from leafmill.streaming.runner import for_each_batch


def apply_index_updates(
    warehouse: Warehouse, updates: DataFrame, index_name: str = "search_index"
) -> DataFrame:
    """Upsert each batch into the stored index and return its entries.

    The index tracks each entry's version, so stale or replayed updates are ignored.
    """
    index = SearchIndex(warehouse, index_name)
    for_each_batch(warehouse, index_name, updates, index.upsert)
    return index.entries()
