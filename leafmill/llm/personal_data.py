"""Finding personal data, with built-in functions only and without a shuffle.

Regular expressions propose spans, validators confirm them, and nearby words move their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from leafmill.llm.corpus import sanitized_text, with_derived_columns
from leafmill.llm.expressions import empty, index_range, let, total

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.3

_SUMS_PER_BLOCK = 64


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def weighted(digit: Column, place: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + place % 2)
        return when(value > 9, value - 9).otherwise(value)

    return total(transform(split(reverse(digits), ""), weighted)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether a bank account number of capitals and digits has the right ISO 7064 check digits."""

    def extend(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        with_digit = remainder * 10 + code - ord("0")
        return (
            when(code < ord("A"), with_digit).otherwise(remainder * 100 + code - 55)
            % 97
        )

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), extend) == 1


def _is_ipv4_address(match: Column) -> Column:
    parts = split(match, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    compact = replace(match, lit(" "))
    return let(
        compact,
        lambda account: F.length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_valid_ssn(match: Column) -> Column:
    """Social security numbers have no part of zeros, and do not start with 666 or 9."""
    return ~match.rlike("^(?:000|666|9)|^....00|0000$")


def _is_ipv6_address(match: Column) -> Column:
    groups = regexp_count(match, lit("[^:]+"))
    gaps = regexp_count(match, lit(":(?=:)"))
    return ((gaps == 0) & (groups == 8)) | ((gaps == 1) & groups.between(2, 7))


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Matches of ``pattern`` that ``confirm`` accepts start at ``score``. Words that match ``support``
    or ``doubt`` nearby raise or lower it. A ``certain`` kind is reported whatever its score.
    Texts that lack the cheaper pattern ``clue`` are not searched.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "example|sample|dummy"
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    clue: str = "[0-9]"
    certain: bool = False


# Possessive repeats keep long runs off the matcher's stack, and the look-behinds keep a search
# from starting again inside a run that has failed. Neither changes what is matched.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.65,
    "e-?mail|mail|mailto|contact|write|reply",
    clue="@",
    certain=True,
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    0.55,
    "ip|address|host|server|client|login",
    "version|release|build|section",
    _is_ipv4_address,
    certain=True,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    0.6,
    "card|credit|debit|visa|mastercard|amex|payment|cvv",
    "isbn|order|tracking|serial",
    _is_card_number,
    certain=True,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.6,
    "phone|telephone|tel|call|mobile|cell|fax",
    "order|invoice|serial|part",
    _is_phone,
    certain=True,
)
BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        "iban|account|bank|transfer",
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9+-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?!-?[0-9])",
        0.5,
        "ssn|social security|taxpayer",
        PHONE.doubt,
        _is_valid_ssn,
    ),
    Recognizer(
        "national_phone",
        r"(?<![0-9+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-]?)"
        r"[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![ .-]?[0-9])",
        0.3,
        PHONE.support,
        PHONE.doubt,
        _is_phone,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.55,
        IP.support,
        confirm=_is_ipv6_address,
        clue="[:=]",
    ),
    Recognizer(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        0.55,
        EMAIL.support,
        clue=r"[\[(]",
    ),
    Recognizer(
        "access_key",
        r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b",
        0.7,
        "key|token|secret|credentials?",
        clue="A[KS]IA|gh._",
    ),
    Recognizer(
        "credential",
        r"""(?<=[:=] ?["']?)(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+""",
        0.3,
        "password|passwd|pwd|secret|token|api.?key",
        clue="[:=]",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``spans`` of personal data in ``text``, and ``redacted_text`` without them.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points from 0, and a
    ``score``. Each kind is matched leftmost and without overlap, and a match that fails its check
    is not tried again in part. Spans of different kinds may overlap. They are ordered by start,
    then as ``recognizers`` is. A null text has no spans, and its redacted text is null.
    """

    def rate(match: Column) -> Column:
        rated = (
            when(match["order"] == n, _to_scored_span(match, r))
            for n, r in enumerate(recognizers)
        )
        return coalesce(*rated)

    def is_reported(span: Column) -> Column:
        certain = [recognizer.kind for recognizer in recognizers if recognizer.certain]
        return span["kind"].isin(certain) | (span["score"] >= min_score)

    proposals = let(
        sanitized_text(), lambda text: _find_candidate_matches(text, recognizers)
    )
    matches = sort_array(flatten(transform(proposals, _locate_matches)))
    return with_derived_columns(
        documents,
        F.filter(transform(matches, rate), is_reported),
        lambda spans: {"spans": spans, "redacted_text": _redact(col("text"), spans)},
    )


def _find_candidate_matches(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    """For each recognizer, its ``matches`` and the ``gaps`` of text around them."""
    clues = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def search(recognizer: Recognizer, present: Column) -> Column:
        def with_gaps(matches: Column) -> Column:
            gaps = when(size(matches) > 0, split(text, recognizer.pattern))
            return struct(matches.alias("matches"), gaps.alias("gaps"))

        found = regexp_extract_all(text, lit(recognizer.pattern), 0)
        has_clue = present[clues.index(recognizer.clue)]
        return let(when(has_clue, found).otherwise(empty("string")), with_gaps)

    return let(
        array(*map(text.rlike, clues)),
        lambda present: array(
            *(search(recognizer, present) for recognizer in recognizers)
        ),
    )


def _locate_matches(proposal: Column, order: Column) -> Column:
    """Each match with its place and context. Places follow from the lengths of matches and gaps."""
    matches = proposal["matches"]
    gaps = proposal["gaps"]
    reach = lit(CONTEXT_CHARS)

    def located(end: Column, number: Column) -> Column:
        context = concat_ws(
            " ", right(gaps[number], reach), left(gaps[number + 1], reach)
        )
        return struct(
            (end - F.length(matches[number])).alias("start"),
            order.alias("order"),
            end.alias("end"),
            matches[number].alias("text"),
            context.alias("context"),
        )

    steps = transform(
        matches, lambda match, number: F.length(gaps[number]) + F.length(match)
    )
    return transform(let(steps, _prefix_sums), located)


def _to_scored_span(match: Column, recognizer: Recognizer) -> Column:
    """The match as a scored span, or null if its check fails."""
    span = struct(
        lit(recognizer.kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        _score_context(match["context"], recognizer).alias("score"),
    )
    return when(recognizer.confirm(match["text"]), span)


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def mentions(words: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    moved = CONTEXT_BOOST * mentions(recognizer.support) - CONTEXT_PENALTY * mentions(
        recognizer.doubt
    )
    return F.round(greatest(least(recognizer.score + moved, lit(1.0)), lit(0.0)), 6)


def _prefix_sums(values: Column, levels: int = 3) -> Column:
    """The sum up to each element. Sums of blocks spare copying a growing array at every step."""
    if levels == 1:
        return transform(values, lambda _, place: total(F.slice(values, 1, place + 1)))

    def part(block: Column, length: Column | int) -> Column:
        return total(F.slice(values, block * _SUMS_PER_BLOCK + 1, length))

    def up_to(place: Column, blocks: Column) -> Column:
        block = (place / _SUMS_PER_BLOCK).cast("int")
        earlier = coalesce(get(blocks, block - 1), lit(0))
        return earlier + part(block, place % _SUMS_PER_BLOCK + 1)

    full = index_range((size(values) / _SUMS_PER_BLOCK).cast("int"))
    sums = transform(full, lambda block: part(block, _SUMS_PER_BLOCK))
    running = let(sums, lambda block_sums: _prefix_sums(block_sums, levels - 1))
    return let(
        running, lambda blocks: transform(values, lambda _, place: up_to(place, blocks))
    )


def _redact(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` for each run of overlapping spans, named after its first."""

    def assemble(characters: Column, ends: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def piece(span: Column, number: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            opens_run = span["start"] >= ends[number]
            return when(opens_run, concat(between(ends[number], span["start"]), label))

        tail = between(element_at(ends, -1), size(characters))
        return concat(array_join(transform(spans, piece), ""), tail)

    sorted_ends = array_prepend(sort_array(spans["end"]), 0)
    redacted = let(
        split(text, ""),
        lambda characters: let(sorted_ends, lambda ends: assemble(characters, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
