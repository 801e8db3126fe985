"""Run a predefined query or job from the command line."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leafmill.encoders import JointModel, hash_terms
from leafmill.formats.docx import convert_text_only
from leafmill.formats.raster import render_blank_page
from leafmill.formats.simple_pdf import decode_simple_pdf
from leafmill.functions.paths import StorageHosts
from leafmill.jobs.conversion import convert_word_files, process_word_folder
from leafmill.jobs.documents import (
    LAYERS,
    DocumentSettings,
    process_pdf_folders,
    rebuild_layers,
)
from leafmill.jobs.indexing import Indexer
from leafmill.jobs.submission import deliver_outbox, submit_callbacks, submit_incidents
from leafmill.jobs.word_report import build_word_report
from leafmill.operators.layers import CHUNK_LENGTH, CHUNK_OVERLAP
from leafmill.operators.tickets import IncidentForm
from leafmill.plans import (
    conversion,
    documents,
    learning,
    search,
    service_desk,
    site,
    words,
)
from leafmill.runtime.session import build_session
from leafmill.sources.files import Folder
from leafmill.sources.transports import HttpTransport
from leafmill.sources.warehouse import ROOT_SETTING, Warehouse
from leafmill.streaming.documents import ingest_new_pdfs

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (words, documents, conversion, search, service_desk, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and function.__annotations__["return"] is DataFrame
    and not name.startswith("_")
}


def _folder(text: str) -> Folder:
    return Folder(*text.split("::", 1))


def _plugin_arg_options(default: Callable | None = None) -> dict:
    return {"type": pkgutil.resolve_name, "default": default, "metavar": "MODULE:NAME"}


_STAND_INS = (convert_text_only, render_blank_page)
_FOLDER = {
    "type": _folder,
    "help": "LOCATION, or LOCATION::ADDRESS if its files go by other paths",
}
_OPTIONS = {
    "data_dir": {"help": "folder with one Parquet file or folder per dataset"},
    "--name": {
        "choices": sorted(QUERIES),
        "default": "top_words_per_corpus",
        "metavar": "QUERY",
    },
    "--store-in": {"help": "warehouse folder that keeps the tables the query stores"},
    "--output": {"help": "new folder for the whole result, as Parquet"},
    "--warehouse": {
        "required": True,
        "help": "folder for tables, models and checkpoints",
    },
    "--schema": {"default": "leafmill", "help": "catalog schema of the tables"},
    "text_files": {"nargs": "+"},
    "--stop-words": {
        "help": "text file with one word per line; default: Spark's English list"
    },
    "roots": {"nargs": "+", **_FOLDER},
    "source": _FOLDER,
    "target": _FOLDER,
    "--images": {"required": True, **_FOLDER},
    "--hosts": {
        "nargs": 2,
        "default": site.HOSTS,
        "metavar": ("DFS_SUFFIX", "BLOB_SUFFIX"),
    },
    "--start": {
        "choices": LAYERS,
        "default": LAYERS[0],
        "help": "the first layer to replace",
    },
    "--chunk-length": {"type": int, "default": CHUNK_LENGTH},
    "--chunk-overlap": {"type": int, "default": CHUNK_OVERLAP},
    "--max-senders": {
        "type": int,
        "default": 16,
        "help": "most requests under way at once",
    },
    "--only-changed": {
        "action": "store_true",
        "help": "leave out files that are indexed",
    },
    "--all": {"action": "store_true", "help": "also replace PDFs that exist"},
    "--decoder": _plugin_arg_options(decode_simple_pdf),
    "--renderer": _plugin_arg_options(render_blank_page),
    "--converter": {"required": True, **_plugin_arg_options()},
    "--text-encoder": _plugin_arg_options(hash_terms),
    "--image-encoder": {
        "help": "default: images take the vector of their page",
        **_plugin_arg_options(),
    },
    "requests": {"help": "JSON-lines file or folder"},
    "url": {"help": "where to POST the payloads"},
    "--choices": {
        "required": True,
        "help": "Parquet table of field_name, choice and skill",
    },
}


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.schema, args.warehouse)


def _build_document_settings(args: Arguments) -> DocumentSettings:
    chunk_options = {
        "chunk_length": args.chunk_length,
        "chunk_overlap": args.chunk_overlap,
    }
    engines = {
        name: getattr(args, name) for name in ("decoder", "renderer") if name in args
    }
    return DocumentSettings(
        args.images, StorageHosts(*args.hosts), **engines, **chunk_options
    )


def _build_indexer(spark: SparkSession, args: Arguments) -> Indexer:
    model = JointModel(args.text_encoder, args.image_encoder)
    return Indexer(
        _build_warehouse(spark, args), args.source, args.images, model, args.decoder
    )


def _submission_options(args: Arguments) -> dict:
    return {"transport": HttpTransport(args.url), "max_senders": args.max_senders}


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a dataset folder."""
    if args.store_in:
        spark.conf.set(ROOT_SETTING, args.store_in)
    return QUERIES[args.name](spark, args.data_dir)


def word_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute and store word statistics for text files."""
    stop_words = (
        spark.read.text(args.stop_words).toDF("word") if args.stop_words else None
    )
    return build_word_report(_build_warehouse(spark, args), args.text_files, stop_words)


def pdf_items(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process folders of PDFs through the bronze, silver and gold layers."""
    return process_pdf_folders(
        _build_warehouse(spark, args), args.roots, _build_document_settings(args)
    )


def rebuild(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the silver and gold layers from stored tables without rereading the PDFs."""
    return rebuild_layers(
        _build_warehouse(spark, args), _build_document_settings(args), args.start
    )


def new_pdfs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally ingest PDFs added since the last run."""
    return ingest_new_pdfs(_build_warehouse(spark, args), args.roots, args.decoder)


def convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert Word files to PDF, preserving the directory structure."""
    warehouse = _build_warehouse(spark, args)
    return convert_word_files(
        warehouse, args.source, args.target, args.converter, not args.all
    )


def word_items(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert Word files to PDF and process the PDFs into items."""
    warehouse = _build_warehouse(spark, args)
    return process_word_folder(
        warehouse,
        args.source,
        args.target,
        _build_document_settings(args),
        args.converter,
    )


def index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add passages and images from Office and PDF files to the search index."""
    return _build_indexer(spark, args).index(args.only_changed)


def sync_index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Index all files and delete entries whose source file no longer exists."""
    return _build_indexer(spark, args).sync()


def incidents(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate incident requests and send the valid ones."""
    form = IncidentForm(spark.read.parquet(args.choices))
    return submit_incidents(
        _build_warehouse(spark, args), args.requests, form, **_submission_options(args)
    )


def outbox(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send the tickets queued by the intake stream."""
    return deliver_outbox(_build_warehouse(spark, args), **_submission_options(args))


def callbacks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Queue a call for every callback request."""
    return submit_callbacks(
        _build_warehouse(spark, args), args.requests, **_submission_options(args)
    )


_STORED = ["--warehouse", "--schema"]
_LAYERS = [*_STORED, "--images", "--hosts", "--chunk-length", "--chunk-overlap"]
_ENGINES = ["--decoder", "--renderer"]
_INDEXER = [
    "source",
    "--images",
    "--text-encoder",
    "--image-encoder",
    "--decoder",
    *_STORED,
]
_SENDING = ["url", "--max-senders", *_STORED]
_COMMANDS = {
    query: ["data_dir", "--name", "--store-in"],
    word_report: ["text_files", "--stop-words", *_STORED],
    pdf_items: ["roots", *_ENGINES, *_LAYERS],
    rebuild: ["--start", *_LAYERS],
    new_pdfs: ["roots", "--decoder", *_STORED],
    convert: ["source", "target", "--converter", "--all", *_STORED],
    word_items: ["source", "target", "--converter", *_ENGINES, *_LAYERS],
    index: [*_INDEXER, "--only-changed"],
    sync_index: _INDEXER,
    incidents: ["requests", *_SENDING, "--choices"],
    outbox: _SENDING,
    callbacks: ["requests", *_SENDING],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="leafmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options, "--output"]:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("leafmill").setLevel(logging.INFO)
    for stand_in in _STAND_INS:
        if stand_in in vars(args).values():
            logging.getLogger(__name__).warning(
                inspect.getdoc(stand_in).splitlines()[0]
            )
    spark = build_session()
    result = args.run(spark, args)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    result.show(truncate=60)
