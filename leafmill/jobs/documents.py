"""Process folders of PDFs through the bronze, silver and gold layers into searchable items.

Every table is fully overwritten from reproducible inputs, so a run interrupted at any layer can
simply be restarted. Decoded output saved by the interrupted run is reused.
"""

import hashlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, length, lit, xxhash64

from leafmill.formats.model import PageRenderer, PdfDecoder
from leafmill.formats.raster import render_blank_page
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.functions.images import IMAGE_KINDS
from leafmill.functions.paths import StorageHosts
from leafmill.functions.text import window_step
from leafmill.operators import extraction, layers
from leafmill.runtime.session import run_concurrently
from leafmill.sources.files import Folder, read_binary_files
from leafmill.sources.sinks import export_binaries
from leafmill.sources.warehouse import Warehouse

LAYERS = ("silver", "gold")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DocumentSettings:
    """Settings for image storage, URL hosts, PDF decoding and rendering, and chunking."""

    image_store: Folder
    hosts: StorageHosts
    decoder: PdfDecoder = decode_simple_pdf
    renderer: PageRenderer | None = render_blank_page
    dpi: int = extraction.RENDER_DPI
    chunk_length: int = layers.CHUNK_LENGTH
    chunk_overlap: int = layers.CHUNK_OVERLAP

    def __post_init__(self):
        window_step(self.chunk_length, self.chunk_overlap)


def process_pdf_folders(
    warehouse: Warehouse, roots: Sequence[Folder], settings: DocumentSettings
) -> DataFrame:
    """Run the full pipeline and return the ``gold_pdf_items_unified`` table."""
    return process_pdfs(warehouse, ingest_pdfs(warehouse, roots), settings)


def ingest_pdfs(warehouse: Warehouse, roots: Sequence[Folder]) -> DataFrame:
    """Load every PDF that ``read_binary_files`` finds under ``roots`` into ``bronze_pdf_bin``."""
    spark = warehouse.spark
    dfs = run_concurrently(
        spark, *(partial(read_binary_files, spark, root) for root in roots)
    )
    return store_pdfs(warehouse, reduce(DataFrame.union, dfs))


def store_pdfs(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite ``bronze_pdf_bin`` with the given files."""
    return warehouse.overwrite("bronze_pdf_bin", extraction.add_file_identifiers(files))


def store_bronze(
    warehouse: Warehouse,
    parts: DataFrame,
    pages: bool = True,
    image_kinds: Sequence[str] = IMAGE_KINDS,
) -> None:
    """Split stored ``decode_pdfs`` output into the bronze page, image and quarantine tables.

    Pages are overwritten only if ``pages`` is true, and images only for the given ``image_kinds``.
    """
    tables = {"bronze_pdf_quarantine": extraction.get_unreadable_files(parts)}
    if pages:
        tables["bronze_pdf_pages"] = extraction.select_page_rows(parts).drop("path")
    if image_kinds:
        images = extraction.build_image_rows(parts).drop("path")
        if set(image_kinds) != set(IMAGE_KINDS) and warehouse.exists(
            "bronze_pdf_images"
        ):
            is_other_kind = ~col("image_kind").isin(*image_kinds)
            images = images.unionByName(
                warehouse.read("bronze_pdf_images").filter(is_other_kind)
            )
        tables["bronze_pdf_images"] = images
    warehouse.overwrite_all(**tables)


def process_pdfs(
    warehouse: Warehouse, pdfs: DataFrame, settings: DocumentSettings
) -> DataFrame:
    """Process ``bronze_pdf_bin`` rows through all layers and export their images."""
    store = settings.image_store
    parts = _load_or_decode_parts(warehouse, pdfs, settings)
    # Decoded rows already include the file path, so the silver layer needs no join.
    pages = extraction.select_page_rows(parts)
    images = extraction.build_image_rows(parts)
    image_files = images.withColumn("relative_path", layers.image_store_path())
    # Export images before writing the gold tables to avoid publishing broken links.
    written_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: export_binaries(image_files, store, "relative_path", "image_bytes"),
        lambda: store_bronze(warehouse, parts),
        lambda: _store_silver(warehouse, pages, images, settings),
    )
    log.info("wrote %d images", written_count)
    return rebuild_layers(warehouse, settings, start="gold")


def _load_or_decode_parts(
    warehouse: Warehouse, pdfs: DataFrame, settings: DocumentSettings
) -> DataFrame:
    """Return ``decoded_pdf_parts``, rebuilding it unless the files, engines and DPI all match."""
    decoder = settings.decoder
    renderer = settings.renderer
    dpi = settings.dpi
    file_stats = pdfs.agg(count("*"), bit_xor(xxhash64("path", "content"))).first()
    cache_key = repr(
        [*file_stats, _engine_fingerprint(decoder), _engine_fingerprint(renderer), dpi]
    )
    if warehouse.exists("decoded_pdf_parts"):
        cached_parts = warehouse.read("decoded_pdf_parts")
        if cached_parts.select("origin").first() == (cache_key,):
            return cached_parts
    parts = extraction.decode_pdfs(pdfs, decoder, renderer=renderer, dpi=dpi)
    return warehouse.overwrite(
        "decoded_pdf_parts", parts.withColumn("origin", lit(cache_key))
    )


def _engine_fingerprint(engine: Callable | None) -> str:
    """Return an importable function's qualified name, or else a hash of the pickled engine."""
    if inspect.isfunction(engine):
        name = f"{engine.__module__}.{engine.__qualname__}"
        if "<" not in name and engine.__module__ != "__main__":
            return name
    return hashlib.sha256(cloudpickle.dumps(engine)).hexdigest()


def rebuild_layers(
    warehouse: Warehouse, settings: DocumentSettings, start: str = "silver"
) -> DataFrame:
    """Rebuild the ``start`` layer and all downstream layers from their stored upstream tables.

    No PDFs are read. Start from ``silver`` after changing URL settings, or from ``gold`` after
    changing the chunk size. Returns the ``gold_pdf_items_unified`` table.
    """
    if start not in LAYERS:
        raise ValueError(f"the layer to start at must be one of {LAYERS}")
    if start == "silver":
        add_path = partial(
            layers.with_file_path, files=warehouse.read("bronze_pdf_bin", ["path"])
        )
        pages, images = map(warehouse.read, ("bronze_pdf_pages", "bronze_pdf_images"))
        _store_silver(warehouse, add_path(pages), add_path(images), settings)
    pages, images = map(warehouse.read, ("silver_pdf_pages", "silver_pdf_images"))
    chunks = layers.text_items(pages, settings.chunk_length, settings.chunk_overlap)
    return publish_items(warehouse, chunks, layers.image_items(images))


def _store_silver(
    warehouse: Warehouse,
    pages: DataFrame,
    images: DataFrame,
    settings: DocumentSettings,
) -> None:
    root = settings.image_store.address
    hosts = settings.hosts
    warehouse.overwrite_all(
        silver_pdf_pages=layers.enrich_pages(pages, hosts),
        silver_pdf_images=layers.enrich_images(images, root, hosts),
    )


def layer_counts(warehouse: Warehouse) -> DataFrame:
    """Return each document's ``pdf_url``, silver and gold row counts, and total chunk length."""
    one = lit(1)
    table_metrics = {
        "silver_pdf_pages": {"silver_pages": one},
        "silver_pdf_images": {"silver_images": one},
        "gold_pdf_text_chunks": {"text_chunks": one, "chunk_length": length("content")},
        "gold_pdf_image_items": {"image_items": one},
        "gold_pdf_items_unified": {"unified_items": one},
    }
    dfs = (
        warehouse.read(table).withColumns(metrics).select("doc_id", "pdf_url", *metrics)
        for table, metrics in table_metrics.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    sums = (
        F.sum(name).alias(name)
        for metrics in table_metrics.values()
        for name in metrics
    )
    return combined.groupBy("doc_id", "pdf_url").agg(*sums).fillna(0)


def publish_items(
    warehouse: Warehouse, chunks: DataFrame, image_items: DataFrame
) -> DataFrame:
    """Write the gold text chunk and image item tables, then write and return the unified table."""
    warehouse.overwrite_all(
        gold_pdf_text_chunks=chunks, gold_pdf_image_items=image_items
    )
    unified = layers.unify_items(
        warehouse.read("gold_pdf_text_chunks"), warehouse.read("gold_pdf_image_items")
    )
    return warehouse.overwrite("gold_pdf_items_unified", unified)
