"""Tests for column name collisions: input columns pass through unless an output overwrites them."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import lit

from leafmill.llm import bpe
from leafmill.llm.decontamination import mark_contaminated
from leafmill.llm.jaccard_join import link_similar_documents
from leafmill.llm.language import fit_language_model
from leafmill.llm.line_dedup import remove_repeated_lines
from leafmill.llm.personal_data import find_personal_data
from leafmill.llm.quality_classifier import fit_quality_model
from leafmill.llm.quality_rules import apply_quality_rules
from leafmill.llm.substring_dedup import remove_repeated_substrings
from leafmill.llm.toxicity import fit_toxicity_model
from tests.comparing import collect_sorted

EXTRA_COLUMN_NAMES = """
    _id _version count line lines words hash size rank digest col pos host item item_id toxic draw
    trusted score spans kept n_words n_lines token_ids component_id removed_spans passages
""".split()


def test_extra_columns_do_not_affect_results(frame, prose):
    shared_text = prose.text(90)
    rows = [
        (1, shared_text, "xx", "a"),
        (2, shared_text, "xx", "a"),
        (3, prose.text(60), None, None),
    ]
    base_df = frame("doc_id long, text string, lang string, source string", rows)
    wide_df = base_df.withColumns(dict.fromkeys(EXTRA_COLUMN_NAMES, lit("mine")))
    labels = frame(
        "doc_id long, toxic int, text string", [(1, 1, "other"), (3, 0, None)]
    )
    items = frame("item_id long, text string, doc_id long", [(1, shared_text[:99], 5)])
    operators = [
        link_similar_documents,
        remove_repeated_substrings,
        remove_repeated_lines,
        find_personal_data,
        apply_quality_rules,
        lambda docs: mark_contaminated(docs, items),
        lambda docs: bpe.encode(docs, {bytes([value]): value for value in range(256)}),
        lambda docs: fit_language_model(docs).predict(docs),
        lambda docs: fit_toxicity_model(docs, labels).score(docs),
        lambda docs: fit_quality_model(docs, labels).score(docs),
    ]

    def check_operator(operator) -> None:
        expected = operator(base_df)
        actual = operator(wide_df)
        assert sorted(actual.columns) == sorted(
            {*expected.columns, *EXTRA_COLUMN_NAMES}
        )
        passthrough_columns = [
            name for name in EXTRA_COLUMN_NAMES if name not in expected.columns
        ]
        expected_rows = [
            (*row, *["mine"] * len(passthrough_columns))
            for row in collect_sorted(expected)
        ]
        assert (
            collect_sorted(actual, *expected.columns, *passthrough_columns)
            == expected_rows
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_operator, operators))
