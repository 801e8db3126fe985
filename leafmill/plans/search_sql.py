"""DuckDB SQL for index maintenance and exact (brute-force) search."""

from leafmill.plans.shared_sql import explode_terms_sql
from leafmill.plans.site import OFFICE_ROOT


def _is_complete_vector(vector: str) -> str:
    return f"len({vector}) = 1024 AND len(list_filter({vector}, lambda x: isfinite(x))) = 1024"


def _is_searchable_vector(vector: str) -> str:
    return f"{_is_complete_vector(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0"


def _top_k_sql(
    scores: str, k: int, columns: str = "content_id", decimals: int = 6
) -> str:
    return f"""
        SELECT query_id,
               (row_number() OVER (
                   PARTITION BY query_id ORDER BY round(score, {decimals}) DESC, content_id
               ))::INT AS rank,
               {columns}, score
        FROM {scores} QUALIFY rank <= {k}
    """


def _hashed_terms(table: str, key: str, text: str) -> str:
    return f"""
        SELECT {key}, position, total / sqrt(sum(total * total) OVER (PARTITION BY {key})) AS weight
        FROM (
            SELECT {key}, (('0x' || digest[1:8])::BIGINT % 1024)::INT AS position,
                   sum(1 - 2 * (('0x' || digest[9:10])::INT % 2)) AS total
            FROM (SELECT {key}, sha256({explode_terms_sql(text)}) AS digest FROM {table})
            GROUP BY ALL HAVING total <> 0
        )
    """


_PASSES_FILTERS = """
    (content_ids IS NULL OR list_contains(content_ids, content_id))
    AND (parent_ids IS NULL OR list_contains(parent_ids, text_document_id)
         OR list_contains(parent_ids, image_document_id))
"""

_WITH_SCORES = f"""
    WITH cosines AS (
        SELECT * EXCLUDE (query_embedding, content_embedding),
               list_cosine_similarity(query_embedding::DOUBLE[], content_embedding::DOUBLE[])
                   AS score
        FROM (SELECT * FROM search_queries WHERE {_is_searchable_vector("query_embedding")}),
             (SELECT * FROM index_entries WHERE {_is_searchable_vector("content_embedding")})
    ),
    occurrences AS (
        SELECT content_id, {explode_terms_sql("concat_ws(' ', document_title, content_text)")} AS term
        FROM index_entries
    ),
    postings AS (
        SELECT content_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
               sum(count(*)) OVER (PARTITION BY content_id) AS size,
               (SELECT count(*) FROM index_entries) AS n,
               (SELECT count(*) FROM occurrences) AS total
        FROM occurrences GROUP BY content_id, term
    ),
    relevance AS (
        SELECT query_id, content_id,
               sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                   / (tf + 1.2 * (0.25 + 0.75 * size / (total / n)))) AS score
        FROM (SELECT DISTINCT query_id, {explode_terms_sql("query_text")} AS term FROM search_queries)
        JOIN postings USING (term) GROUP BY ALL
    )
"""

WITH_UPDATED_INDEX = f"""
    WITH valid_updates AS (
        SELECT * FROM index_updates WHERE content_id <> '' AND {_is_complete_vector("content_embedding")}
    ),
    updated_index AS (
        SELECT * FROM (SELECT * FROM valid_updates UNION ALL BY NAME SELECT * FROM index_entries)
        QUALIFY row_number() OVER (
            PARTITION BY content_id ORDER BY sent_at DESC NULLS LAST, update_id DESC
        ) = 1
    )
"""

VECTOR_SEARCH = _WITH_SCORES + _top_k_sql("cosines", 10)

FILTERED_VECTOR_SEARCH = _WITH_SCORES + _top_k_sql(
    f"cosines WHERE {_PASSES_FILTERS}", 10
)

KEYWORD_SEARCH = _WITH_SCORES + _top_k_sql("relevance", 10)

STORED_KEYWORD_SEARCH = KEYWORD_SEARCH

DOCUMENT_SEARCH = f"""{_WITH_SCORES},
    best_of_document AS (
        SELECT *, coalesce(text_document_id, image_document_id) AS document_id
        FROM cosines WHERE document_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY query_id, document_id ORDER BY round(score, 6) DESC, content_id
        ) = 1
    )
    {_top_k_sql("best_of_document", 5, "document_id, content_id, document_title")}
"""

HYBRID_SEARCH = f"""{_WITH_SCORES},
    by_vector AS ({_top_k_sql("cosines", 50)}),
    by_keyword AS ({_top_k_sql("relevance", 50)}),
    fused AS (
        SELECT query_id, content_id, v.rank AS vector_rank, k.rank AS keyword_rank,
               coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0) AS score
        FROM by_vector v FULL JOIN by_keyword k USING (query_id, content_id)
    )
    {_top_k_sql("fused", 10, "content_id, vector_rank, keyword_rank", decimals=9)}
"""

TEXT_EMBEDDINGS = _hashed_terms("index_entries", "content_id", "content_text")

SEARCH_BY_TEXT = f"""
    WITH scores AS (
        SELECT query_id, content_id, sum(q.weight * e.weight) AS score
        FROM ({_hashed_terms("search_queries", "query_id", "query_text")}) q
        JOIN ({TEXT_EMBEDDINGS}) e USING (position)
        GROUP BY ALL HAVING score > 0.000001
    )
    {_top_k_sql("scores", 10)}
"""

INDEX_LOOKUP = f"""
    SELECT query_id, content_id, text_document_id, image_document_id, content_text, content_path,
           location_metadata.page_number AS page_number
    FROM search_queries, index_entries
    WHERE (content_ids IS NOT NULL OR parent_ids IS NOT NULL) AND {_PASSES_FILTERS}
"""

INDEX_UPSERT = f"""{WITH_UPDATED_INDEX}
    SELECT content_id, update_id, text_document_id, image_document_id, document_title,
           content_text, content_path, location_metadata.page_number AS page_number,
           location_metadata.bounding_polygons AS bounding_polygons,
           list_sum(list_filter(content_embedding::DOUBLE[], lambda x: isfinite(x)))
               AS embedding_sum
    FROM updated_index
"""

_REFRESHED_INDEX = f"""{WITH_UPDATED_INDEX},
    fresh AS (
        SELECT *, coalesce(text_document_id, image_document_id) AS document_id
        FROM valid_updates WHERE document_id IS NOT NULL
        QUALIFY sent_at = max(sent_at) OVER (PARTITION BY document_id)
    ),
    untouched AS (
        SELECT * FROM (
            SELECT *, coalesce(text_document_id, image_document_id) AS document_id
            FROM index_entries
        ) ANTI JOIN fresh USING (document_id)
    )
    SELECT * FROM (SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM untouched)
    QUALIFY row_number() OVER (
        PARTITION BY content_id ORDER BY sent_at DESC NULLS LAST, update_id DESC
    ) = 1
"""

INDEX_DOCUMENT_REFRESH = f"""
    SELECT content_id, document_id, update_id, content_text, content_path FROM ({_REFRESHED_INDEX})
"""

KEYWORD_INDEX_MAINTENANCE = f"""
    WITH refreshed AS ({_REFRESHED_INDEX})
    SELECT * FROM ({KEYWORD_SEARCH.replace("index_entries", "refreshed")})
"""

INDEX_COVERAGE = rf"""
    WITH sources AS (
        SELECT sha256(path) AS document_id, path FROM stored_files
        WHERE starts_with(path, '{OFFICE_ROOT}') AND regexp_matches(path, '(?i)\.(pdf|docx?)$')
    ),
    owned AS (
        SELECT *, coalesce(text_document_id, image_document_id) AS document_id
        FROM index_entries WHERE document_id IS NOT NULL
    )
    SELECT document_id, path,
           CASE WHEN path IS NULL THEN 'orphaned' WHEN count(content_id) = 0 THEN 'not_indexed'
                ELSE 'indexed' END AS status,
           count(text_document_id) AS passages,
           count(content_id) FILTER (text_document_id IS NULL) AS images,
           count(content_id) FILTER (content_embedding IS NULL) AS without_vector
    FROM sources FULL JOIN owned USING (document_id) GROUP BY document_id, path
"""
