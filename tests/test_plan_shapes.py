"""Tests for the physical plan properties that keep common queries efficient at scale."""

import random
import re

import pytest

from leafmill.cli import QUERIES
from leafmill.jobs.images import deduplicate_images_by_path
from leafmill.operators import conversion, extraction, layers
from leafmill.plans.site import HOSTS, IMAGE_ROOT
from leafmill.sources.datasets import read_dataset
from tests.building import at
from tests.comparing import get_physical_plan, collect_sorted
from tests.odd_rows import write_datasets

EXPECTED_SHUFFLE_COUNTS = {
    "clean_lines": 0,
    "sample_lines": 0,
    "sample_words": 0,
    "page_text_hashes": 0,
    "word_counts": 2,
    "line_slice": 1,
    "top_words_per_corpus": 2,
    "approx_frequent_words": 1,
    "log_frequency_histogram": 3,
    "image_size_bounds": 1,
    "incident_validation": 1,
    "callback_routing": 1,
    "reply_parsing": 1,
    "delivery_backlog": 3,
    "layer_integrity_audit": 3,
}


@pytest.fixture
def plan(spark, data_root, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_queries_avoid_python_udfs_and_extra_shuffles(plan, name):
    plan_text = plan(name)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_text)
    assert plan_text.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[name]


@pytest.mark.parametrize(
    "name", ["pending_conversions", "index_coverage", "document_inventory"]
)
def test_path_queries_prune_content_column(plan, name):
    assert "content:binary" not in plan(name)


def test_filters_are_pushed_down_to_scan(plan):
    assert "StringStartsWith(path," in plan("pdf_folder_preview")
    assert "In(impact," in plan("callback_routing")


def test_vector_search_shuffles_only_candidates(plan):
    plan_text = plan("vector_search")
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "Exchange"
    ) < plan_text.index("MapInArrow")
    assert "content_text" not in plan_text


def test_pdf_to_gold_pipeline_has_no_shuffle(spark, data_root, as_if_large):
    files_df = read_dataset(spark, str(data_root / "sf0.001"), "stored_files")
    decoded_df = extraction.decode_pdfs(extraction.add_file_identifiers(files_df))
    items_df = layers.unify_items(
        layers.text_items(
            layers.enrich_pages(extraction.select_page_rows(decoded_df), HOSTS)
        ),
        layers.image_items(
            layers.enrich_images(
                extraction.build_image_rows(decoded_df), IMAGE_ROOT, HOSTS
            )
        ),
    )
    assert "Exchange" not in get_physical_plan(items_df)


def test_path_lookup_is_broadcast_despite_large_file_contents(spark, frame, tmp_path):
    files = [
        (f"{n}.pdf", at(), 1, random.Random(n).randbytes(1 << 20)) for n in range(40)
    ]
    files_df = read_dataset(
        spark, write_datasets(tmp_path, {"stored_files": files}), "stored_files"
    )
    plan_text = get_physical_plan(
        layers.with_file_path(frame("pdf_images", [("doc",)]), files_df)
    )
    assert "BroadcastHashJoin" in plan_text and "hashpartitioning" not in plan_text


def test_skipped_conversion_content_is_filtered_before_shuffle(frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    conversions_df = frame(
        "source_path string, target_existed boolean", [("done", True), ("new", False)]
    )
    files_df = frame(
        "source_path string, content binary", [("done", b"1"), ("new", b"2")]
    )
    joined_df = conversion.attach_pending_content(conversions_df, files_df)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(joined_df),
    )
    assert collect_sorted(joined_df, "source_path", "content") == [
        ("done", None),
        ("new", b"2"),
    ]


def test_image_deduplication_shuffles_only_duplicate_paths(frame):
    rows = [("shared", "a"), ("shared", "b"), ("own", "c")]
    deduplicated_df = deduplicate_images_by_path(
        frame("relative_path string, image_id string", rows)
    )
    assert re.search(
        r"Union\n.*BroadcastHashJoin.*LeftAnti", get_physical_plan(deduplicated_df)
    )
    assert collect_sorted(deduplicated_df) == [("own", "c"), ("shared", "b")]
