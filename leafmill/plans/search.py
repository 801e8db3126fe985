"""Search index maintenance and queries: ``index_entries``, ``index_updates``, ``search_queries``.

An entry is a passage or an image from a document. Hits are ranked by score, then by key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from leafmill.encoders import JointModel, TextEncoder, encode_terms
from leafmill.functions.vectors import finite_sum
from leafmill.jobs.keyword_index import KeywordIndex
from leafmill.jobs.search_index import SearchIndex
from leafmill.jobs.vector_index import VectorIndex
from leafmill.operators import embedding, indexing, layers, search
from leafmill.operators.related import find_related_entries
from leafmill.plans import site
from leafmill.runtime.balancing import lookup_join, with_known_size
from leafmill.runtime.scratch import materialize
from leafmill.sources.datasets import read_dataset
from leafmill.sources.warehouse import Warehouse


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "index_entries")


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "search_queries")


def _build_search_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    index = SearchIndex(Warehouse.default(spark))
    index.load(_read_entries(spark, data_dir))
    return index


def _build_vector_index(spark: SparkSession, data_dir: str, **options) -> VectorIndex:
    index = VectorIndex(Warehouse.default(spark))
    index.build(search.entry_vectors(_read_entries(spark, data_dir)), **options)
    return index


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and upsert the valid updates. Each embedding is reported as its sum."""
    index = _build_search_index(spark, data_dir)
    index.upsert(read_dataset(spark, data_dir, "index_updates"))
    return index.entries().select(
        "content_id",
        "update_id",
        "text_document_id",
        "image_document_id",
        "document_title",
        "content_text",
        "content_path",
        "location_metadata.*",
        finite_sum("content_embedding").alias("embedding_sum"),
    )


def index_document_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then replace all entries of each reindexed document."""
    index = _build_search_index(spark, data_dir)
    index.refresh_documents(read_dataset(spark, data_dir, "index_updates"))
    document_id = indexing.parent_document_id().alias("document_id")
    return index.entries().select(
        "content_id", document_id, "update_id", "content_text", "content_path"
    )


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unindexed office files and orphaned entries whose source file is missing."""
    files = read_dataset(spark, data_dir, "stored_files")
    return indexing.index_coverage(
        _read_entries(spark, data_dir), files, site.OFFICE_ROOT
    )


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entries for each query by key or by parent document."""
    return search.filter_index(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir)
    ).select(
        "query_id",
        "content_id",
        "text_document_id",
        "image_document_id",
        "content_text",
        "content_path",
        "location_metadata.page_number",
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 exact nearest neighbors of each query vector."""
    return search.vector_search(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir)
    )


def filtered_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors among the entries that match each query's filters."""
    return search.filtered_vector_search(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir)
    )


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 documents per query vector, each with its highest-scoring entry."""
    return search.document_search(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir)
    )


def search_by_text(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = encode_terms
) -> DataFrame:
    """Return the 10 passages nearest to each query text, re-encoding both with the same model."""
    return search.search_by_text(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir), encoder=encoder
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 entries per query by BM25 score over title and text."""
    return search.keyword_search(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir)
    )


def stored_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist an inverted index for reuse by later batches, and run the keyword queries on it."""
    index = KeywordIndex(Warehouse.default(spark))
    index.build(_read_entries(spark, data_dir))
    return index.search(_read_queries(spark, data_dir))


def keyword_index_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyword index, update it incrementally for reindexed documents, and search it."""
    warehouse = Warehouse.default(spark)
    entries = _read_entries(spark, data_dir)
    search_index = SearchIndex(warehouse)
    keyword_index = KeywordIndex(warehouse)
    search_index.load(entries)
    keyword_index.build(entries)
    search_index.refresh_documents(read_dataset(spark, data_dir, "index_updates"))
    keyword_index.follow(search_index)
    return keyword_index.search(_read_queries(spark, data_dir))


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 entries per query by rank fusion of 50 vector and 50 keyword hits."""
    return search.hybrid_search(
        _read_entries(spark, data_dir), _read_queries(spark, data_dir)
    )


def index_cell_training(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster the vectors into stored index cells and return each entry's cell and similarity."""
    index = _build_vector_index(spark, data_dir, seed=seed, recall=None)
    return index.members().select("content_id", "cell", "similarity")


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index, probe a few of its cells per query, and report the recall."""
    queries = search.query_vectors(_read_queries(spark, data_dir))
    return _build_vector_index(spark, data_dir).search_and_audit(queries)


def vector_index_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index, update it incrementally for reindexed documents, and search it."""
    warehouse = Warehouse.default(spark)
    entries = _read_entries(spark, data_dir)
    search_index = SearchIndex(warehouse)
    vector_index = VectorIndex(warehouse)
    search_index.load(entries)
    vector_index.build(search.entry_vectors(entries))
    search_index.refresh_documents(read_dataset(spark, data_dir, "index_updates"))
    vector_index.follow(search_index)
    return vector_index.search_and_audit(
        search.query_vectors(_read_queries(spark, data_dir))
    )


def related_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's 4 approximate nearest neighbors, for related-content links."""
    return find_related_entries(search.entry_vectors(_read_entries(spark, data_dir)))


def text_embeddings(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = encode_terms
) -> DataFrame:
    """Write a new float embedding for every passage and return the non-zero weights."""
    passages = (
        _read_entries(spark, data_dir).select("content_id", "content_text").dropna()
    )
    encoded = embedding.embed_text(
        passages, "content_text", encoder, precision="double"
    )
    vectors = materialize(encoded.drop("content_text"))
    float_embedding = col("vector").cast("array<float>").alias("content_embedding")
    passage_embeddings = vectors.select("content_id", float_embedding)
    Warehouse.default(spark).overwrite("passage_embeddings", passage_embeddings)
    return embedding.vector_weights(vectors, "content_id")


def _store_image_embeddings(
    spark: SparkSession, data_dir: str, model: JointModel
) -> DataFrame:
    """Write ``image_embeddings``; quarantine images with unusable bytes in ``images_set_aside``."""
    warehouse = Warehouse.default(spark)
    page_keys = ["doc_id", "page_num"]
    image_cols = ["image_id", *page_keys, "image_kind"]
    images = read_dataset(spark, data_dir, "pdf_images").select(
        *image_cols, "image_bytes"
    )
    has_bytes = coalesce(length("image_bytes") > 0, lit(False))
    if model.image is None:
        pages = layers.current_pages(read_dataset(spark, data_dir, "pdf_pages"))
        page_texts = with_known_size(
            pages.select(*page_keys, col("page_text_raw").alias("surrounding_text"))
        )
        model_inputs = lookup_join(
            images.filter(has_bytes).select(image_cols).distinct(),
            page_texts,
            page_keys,
            "left",
        )
    else:
        model_inputs = images.filter(has_bytes)
    embeddings = embedding.embed_images(model_inputs, model).select(
        *image_cols, "vector", "error"
    )
    empty_images = images.filter(~has_bytes).select(
        *image_cols, lit(None), lit(embedding.NO_BYTES_ERROR)
    )
    results = materialize(embeddings.union(empty_images).dropDuplicates(["image_id"]))
    warehouse.overwrite_all(
        image_embeddings=results.filter("error IS NULL").drop("error"),
        images_set_aside=results.filter("error IS NOT NULL").drop("vector"),
    )
    return warehouse.read("image_embeddings")


def image_embeddings(
    spark: SparkSession, data_dir: str, model: JointModel = JointModel(encode_terms)
) -> DataFrame:
    """Write a vector in the text embedding space for each usable image; return non-zero weights.

    With the default model, an image gets the embedding of the text on its page.
    """
    return embedding.vector_weights(
        _store_image_embeddings(spark, data_dir, model), "image_id"
    )


def text_to_image_search(
    spark: SparkSession, data_dir: str, model: JointModel = JointModel()
) -> DataFrame:
    """Return up to 10 page renders and figures matching each query text, using a multimodal model."""
    images = _store_image_embeddings(spark, data_dir, model).withColumnRenamed(
        "image_id", "content_id"
    )
    vectors = search.select_searchable(images, "vector", "content_id")
    hits = search.nearest_to_texts(
        vectors, _read_queries(spark, data_dir), 10, model.text
    )
    image_cols = col("content_id").alias("image_id"), "doc_id", "page_num", "image_kind"
    return hits.join(images, "content_id").select(
        "query_id", "rank", *image_cols, "score"
    )
