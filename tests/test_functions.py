"""Edge-case and property-based tests for the column functions."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat, size

from leafmill.functions import ids, images, paths, records, text, vectors
from leafmill.plans.site import HOSTS
from tests.building import vector
from tests.comparing import reference_chunks
from tests.odd_rows import sha256

fast_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
edge_case_texts = st.lists(
    st.text("aB3é😀-' \t\n\x1f\x85\u00a0\u200b\u3000", max_size=40),
    min_size=20,
    max_size=30,
)


@pytest.fixture
def apply(frame):
    def apply_function(function, values, types="string"):
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(types.split())
        )
        df = frame(
            schema,
            [value if isinstance(value, tuple) else (value,) for value in values],
        )
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return apply_function


@pytest.fixture
def check(apply):
    def assert_cases(function, cases, types="string"):
        assert dict(zip(cases, apply(function, list(cases), types))) == cases

    return assert_cases


def test_clean_words_deletes_rather_than_replaces(check):
    check(
        text.clean_words,
        {"  Don't stop-2x! ": "dont stop2x", "Für élan": "fr lan", None: None},
    )
    check(
        lambda line: text.clean_words(line, any_script=True), {"Für Élan!": "für élan"}
    )
    check(text.word_pieces, {"a  b\tc": ["a", "", "b\tc"]})


@fast_settings
@given(lines=edge_case_texts)
def test_clean_words_is_idempotent_and_matches_python(apply, lines):
    filtered = (
        "".join(c for c in s if c.isspace() or c.isascii() and c.isalnum())
        for s in lines
    )
    cleaned = [line.lower().strip() for line in filtered]
    assert apply(text.clean_words, lines + cleaned) == cleaned * 2


def test_unicode_and_ascii_whitespace_handling(check):
    check(text.normalize_whitespace, {"a\u00a0b \n c\x1c": "a b c"})
    check(
        lambda page: text.normalize_whitespace(page, False),
        {"\ta\u00a0b \n c": "a\u00a0b c"},
    )
    check(text.is_blank, {None: True, "": True, "\u2003\x1d": True, "\u200b": False})


@fast_settings
@given(pages=edge_case_texts, length=st.integers(1, 9), data=st.data())
def test_chunks_match_reference_implementation(apply, pages, length, data):
    overlap = data.draw(st.integers(0, length - 1))
    chunks = apply(lambda page: text.chunk_text(page, length, overlap), pages)
    assert chunks == [reference_chunks(page, length, overlap) for page in pages]


def test_chunk_lengths_at_window_boundaries(apply):
    pages = ["x" * length for length in (1200, 1201, 2251)]
    chunks = apply(lambda page: text.chunk_text(page, 1200, 150), pages)
    assert [list(map(len, page_chunks)) for page_chunks in chunks] == [
        [1200],
        [1200, 151],
        [1200, 1200, 151],
    ]


def test_long_text_is_chunked_without_truncation(spark):
    chunks = text.chunk_text(repeat(lit("é😀 "), 1_000_000), 1200, 150)
    assert spark.range(1).select(size(chunks)).first()[0] == math.ceil(
        (2_999_999 - 150) / 1050
    )


@pytest.mark.parametrize("overlap", [-1, 10, 11])
def test_chunk_text_rejects_invalid_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        text.chunk_text("page", 10, overlap)


def test_id_functions_differ_in_null_handling(check):
    check(ids.sha256_text, {None: sha256(""), "é": sha256("é")})
    check(ids.stable_id, {("a", None, 7): sha256("a||||7")}, "string int int")
    check(ids.item_id, {("a", None, 7): sha256("a||7")}, "string int int")


def test_storage_url(check):
    cases = {
        "abfss://c@a.dfs.example.net/x/y $1.pdf": "https://a.blob.example.net/c/x/y $1.pdf",
        "abfss://c@a.dfs.example.net/": None,
        "abfss://c@a.dfsXexample.net/x": None,
        "file:/x.pdf": None,
        "": None,
        None: None,
    }
    check(lambda path: paths.storage_url(path, HOSTS), cases)


def test_file_extensions_mime_types_and_target_paths(check):
    cases = {
        "a.JPG": "jpg",
        "a.tar.gz": "gz",
        "a.": "png",
        "a": "png",
        "a.b\n": "png",
        None: "png",
    }
    check(lambda name: paths.file_extension(name, "png"), cases)
    check(images.image_mime, {"JPEG": "image/jpeg", None: "application/octet-stream"})
    check(
        lambda p: paths.target_path(p, "in/", "out/"),
        {"in/v1.2/a.b.DOCX": "out/v1.2/a.b.pdf"},
    )


def test_image_name_does_not_truncate_page_numbers(check):
    cases = {
        (3, "embedded", 0, "png"): "p0003_embedded_0.png",
        (12345, "page_render", None, "png"): "page_12345.png",
    }
    check(images.image_name, cases, "int string int string")


def test_fit_image_size(check):
    cases = {
        (2000, 100): (2000, 100, False),
        (3000, 1000): (2000, 666, True),
        (1, 9000): (1, 2000, True),
        (0, 5): None,
        (None, 5): None,
    }
    check(images.fit_image_size, cases, "int int")
    check(
        lambda w, h: images.fit_image_size(w, h, 100, 10),
        {(300, 60): (50, 10, True)},
        "int int",
    )


def test_searchable_vectors(apply):
    invalid = [None, [], vector(0), vector(1, size=5)]
    invalid += [vector(1, value) for value in (None, math.nan, math.inf, -math.inf)]
    assert (
        apply(vectors.is_searchable, [vector(-1), *invalid], "array<float>")
        == [True] + [False] * 8
    )


def test_clean_phone(check):
    # These phone numbers are fictitious.
    cases = {
        "+1 (202) 555-0100": "12025550100",
        "555-0100": "9999999999",
        None: "9999999999",
    }
    check(records.clean_phone, cases)


def test_json_object_requires_exactly_one_valid_object(check):
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"seal":1}]',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": ',
        None,
    ]
    nested = '{"a": {"z": 1, "b": [ ]}, "n": null}'
    valid = {" {} ": {}, nested: {"a": '{"z":1,"b":[]}', "n": None}}
    check(records.json_object, dict.fromkeys(invalid) | valid)
    check(
        lambda body: records.get_json_field(records.json_object(body), "a"),
        {'{"a":1,"a":2}': "2"},
    )


@fast_settings
@given(
    objects=st.lists(
        st.dictionaries(st.text(max_size=5), st.text(max_size=9)), min_size=1
    )
)
def test_json_objects_round_trip(apply, objects):
    assert (
        apply(records.json_object, [json.dumps(obj, indent=1) for obj in objects])
        == objects
    )
