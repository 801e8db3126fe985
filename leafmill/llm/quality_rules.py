"""Rule-based quality filtering with built-in functions only.

Besides rules on each text alone, lines that many documents of one host share are removed as
boilerplate, and documents that consist mostly of them are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from leafmill.llm.corpus import (
    KEY,
    document_key,
    store,
    sanitized_text,
    join_document_results,
    with_derived_columns,
)
from leafmill.llm.expressions import empty, index_range, let, total
from leafmill.llm.line_dedup import remove_lines
from leafmill.runtime.balancing import lookup_join_with_counts, lookup_join
from leafmill.runtime.scratch import release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """What the rules allow.

    A text fails by itself with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated windows. A line is boilerplate on a host if more than
    ``max_line_documents`` of its documents hold it, or more than ``max_line_percent`` of them and
    more than ``tolerated_line_documents``. A document is depleted if boilerplate makes up more than
    ``max_removed_percent`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 50
    max_line_percent: float = 1
    tolerated_line_documents: int = 4
    max_removed_percent: float = 60


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure each text, remove its boilerplate lines and decide whether it is ``kept``.

    Words are runs without ASCII white space. Added from the original text are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words`` (words in three-word windows that occur twice or
    more) and ``base_failed``. A null or empty text has zeros and fails.

    Lines are compared across the documents of a ``host`` in lower case, with single spaces and all
    numbers alike; rows without a host form one host. ``text`` loses the boilerplate lines, which
    ``n_removed_lines`` and ``n_removed_words`` count. Kept is what neither fails nor is depleted.
    """

    def measures(found: Column) -> dict[str, Column]:
        words = found["n_words"]
        repeated = found["n_repeat_words"]
        failed = (words < limits.min_words) | (
            100 * repeated > limits.max_repeat_percent * words
        )
        return {
            **{name: found[name] for name in _STATISTIC_COLUMNS},
            "base_failed": failed,
        }

    def verdict(found: Column) -> dict[str, Column]:
        removed = coalesce(found["words"], lit(0))
        depleted = 100 * removed > limits.max_removed_percent * col("n_words")
        return {
            "text": remove_lines(col("text"), found["lines"]),
            "n_removed_lines": size(coalesce(found["lines"], empty("int"))).cast(
                "long"
            ),
            "n_removed_words": removed,
            "kept": ~col("base_failed") & ~depleted,
        }

    measured = with_derived_columns(
        documents, let(sanitized_text(), _compute_statistics), measures
    )
    return join_document_results(
        measured, _find_boilerplate(documents, host, limits), verdict, host
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _compute_statistics(text: Column) -> Column:
    def measure(words: Column) -> Column:
        filled = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(filled, lambda lines: size(lines) - size(array_distinct(lines))),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(n)
                for value, n in zip(values, _STATISTIC_COLUMNS)
            )
        )

    return let(_extract_words(text), measure)


def _count_repeated_words(words: Column) -> Column:
    """Sorting a text's windows by their hash brings the equal ones together."""

    def window(start: Column) -> Column:
        hashed = xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS)))
        return struct(hashed.alias("hash"), start.alias("start"))

    def repeated_starts(windows: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return one["hash"].isin(
                *(get(windows, place + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def new_words(start: Column, place: Column) -> Column:
            return least(start - get(starts, place - 1), lit(_WINDOW_WORDS))

        return total(transform(starts, new_words))

    windows = sort_array(
        transform(index_range(size(words) - _WINDOW_WORDS + 1), window)
    )
    return let(let(windows, repeated_starts), covered)


def _find_boilerplate(
    documents: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Per document that has any: the numbers of its boilerplate ``lines``, and their ``words``."""
    texts = documents.select(
        *document_key(host),
        xxhash64(host).alias("host"),
        sanitized_text().alias("text")
    )
    spaced = trim(
        regexp_replace("col", r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")
    )
    normal = regexp_replace(lower("spaced"), "[0-9]+", "0")
    spaces = octet_length("spaced") - octet_length(replace("spaced", lit(" ")))
    stored = store(
        texts.select(*KEY, "host", posexplode(split("text", "\n")))
        .select(*KEY, "host", col("pos").alias("number"), spaced.alias("spaced"))
        .withColumns(
            {"line": xxhash64(normal), "words": when(col("spaced") != "", spaces + 1)}
        )
        .drop("spaced")
    )
    lines = stored.filter(col("words").isNotNull())
    holders = col("holders")
    shared = store(
        lines.groupBy("host", "line")
        .agg(count("*").alias("count"), count_distinct(*KEY).alias("holders"))
        .filter(
            holders > min(limits.tolerated_line_documents, limits.max_line_documents)
        )
    )
    hosts = store(
        stored.filter("number = 0")
        .groupBy("host")
        .agg(count_distinct(*KEY).alias("documents"))
    )
    common = 100 * holders > limits.max_line_percent * col("documents")
    frequent = store(
        lookup_join(shared, hosts, "host")
        .filter((holders > limits.max_line_documents) | common)
        .select("host", "line", "count")
    )
    found = store(
        lookup_join_with_counts(lines, frequent, ["host", "line"])
        .groupBy(KEY)
        .agg(collect_set(struct("number", "words")).alias("found"))
        .select(
            *KEY,
            col("found.number").alias("lines"),
            total(col("found.words")).alias("words")
        )
    )
    release(stored, shared, hosts, frequent)
    return found
