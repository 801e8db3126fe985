"""Tests for per-document quality rules and per-host boilerplate removal."""

from leafmill.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.comparing import collect_sorted
from tests.llm import by_hand

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_quality_metrics_match_reference(frame, prose, odd_rows):
    fragments = [*"ab😀#<  \n\n\t\x0b\x1c ", "c d "]
    samples = [
        "".join(prose.random.choices(fragments, k=length)) for length in range(400)
    ]
    repeated_passage = prose.text(25)
    samples += [
        f"{repeated_passage} {prose.text(50)} {repeated_passage}",
        f"{prose.text(60_000)} " * 2,
    ]
    for row in apply_quality_rules(
        frame(SOURCE_DOCS_SCHEMA, [*enumerate(samples), *odd_rows])
    ).collect():
        original_text = (
            samples[row.doc_id] if row.doc_id in range(len(samples)) else row.text
        )
        assert tuple(row[name] for name in METRIC_COLUMNS) == by_hand.quality_metrics(
            original_text
        )
        assert not (row.kept and row.base_failed)


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(
    frame, prose, as_if_large
):
    boilerplate = prose.text(50)
    bodies = [prose.text(count) for count in (60, 60, 60, 10, 60, 60)]
    rows = [
        (0, f"{bodies[0]}\n\n{boilerplate} 2024", None),
        (1, f"  {boilerplate.upper()}\t 7 \n\n{bodies[1]}", None),
        (2, f"{bodies[2]}\n\n", None),
        (3, f"{bodies[3]}\n{boilerplate} 1", None),
        *[(4, f"{bodies[4]}\n{boilerplate} 1", "other")] * 3,
        (5, f"{bodies[5]}\n{boilerplate} 1", "other"),
    ]
    result_df = apply_quality_rules(
        frame(SOURCE_DOCS_SCHEMA, rows),
        limits=QualityThresholds(tolerated_line_documents=2),
    )
    assert collect_sorted(
        result_df, "doc_id", "text", "n_removed_lines", "n_removed_words", "kept"
    ) == [
        (0, f"{bodies[0]}\n", 1, 51, True),
        (1, f"\n{bodies[1]}", 1, 51, True),
        (2, rows[2][1], 0, 0, True),
        (3, bodies[3], 1, 51, False),
        *[(4, rows[4][1], 0, 0, True)] * 3,
        (5, rows[7][1], 0, 0, True),
    ]


def test_lines_below_percent_threshold_are_removed_only_above_absolute_limit(
    frame, prose
):
    lines = ["rare"] * 3 + ["often"] * 4 + [prose.text(5) for _ in range(93)]
    thresholds = QualityThresholds(
        max_line_documents=3, max_line_percent=10, tolerated_line_documents=1
    )
    result_df = apply_quality_rules(
        frame(SOURCE_DOCS_SCHEMA, list(enumerate(lines))), limits=thresholds
    )
    assert collect_sorted(result_df.filter("n_removed_lines > 0"), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
