"""Persistent inverted index for batch keyword search without scanning the source text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leafmill.jobs.search_index import SearchIndex, with_update_stamp
from leafmill.operators import keywords
from leafmill.runtime.balancing import lookup_join
from leafmill.runtime.scratch import materialize, release
from leafmill.sources.warehouse import Warehouse

_POSTINGS_SCHEMA = "term string, content_id string, stamp long, length int, tf long"
_MAX_PUSHED_TERMS = 1000


class KeywordIndex:
    """A postings table sorted by term, so searches can skip data for unrelated terms."""

    def __init__(self, warehouse: Warehouse, name: str = "keyword_postings"):
        self.table = warehouse.keyed_table(
            name, _POSTINGS_SCHEMA, ["term", "content_id"]
        )

    def build(self, entries: DataFrame) -> None:
        """Build the index, range-partitioned by term and key to spread common terms over files."""
        postings = materialize(
            keywords.build_postings(with_update_stamp(entries), keep=["stamp"])
        )
        by_term = postings.repartitionByRange(
            "term", "content_id"
        ).sortWithinPartitions("term")
        self.table.overwrite(by_term)
        release(postings)

    def follow(self, index: SearchIndex) -> None:
        """Incrementally sync the postings with the search index they were built from.

        Reads text only for changed entries and updates the postings atomically.
        """
        postings = self.table.read()
        snapshot = postings.filter(col("term") == keywords.ALL_ENTRIES_TERM).select(
            "content_id", "stamp"
        )
        changed_entries, stale_keys = index.changes_since(snapshot)
        stale_postings = lookup_join(postings, stale_keys, "content_id", "left_semi")
        self.table.merge(
            keywords.build_postings(changed_entries, keep=["stamp"]), stale_postings
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` BM25 hits per query, matching ``keyword_search``.

        Falls back to a full scan if the batch has too many terms for predicate pushdown.
        """
        postings = self.table.read()
        query_terms = keywords.extract_query_terms(queries)
        term_rows = (
            query_terms.select("term").distinct().limit(_MAX_PUSHED_TERMS + 1).collect()
        )
        if len(term_rows) > _MAX_PUSHED_TERMS:
            matching_postings = keywords.filter_by_query_terms(postings, query_terms)
        else:
            terms = [keywords.ALL_ENTRIES_TERM, *(row.term for row in term_rows)]
            matching_postings = postings.filter(col("term").isin(terms))
        return keywords.rank_by_bm25(matching_postings.drop("stamp"), query_terms, k)
