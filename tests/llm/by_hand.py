"""Naive reference implementations of the exact operators, for rows of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sort_rows(rows) -> list[tuple]:
    """Return the rows sorted, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def shingles(words: list[str], width: int) -> set[tuple]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def lines_left(rows, min_chars, min_documents, select_owner) -> list[tuple]:
    """Deduplicate lines; return each row's id, remaining text, and total and dropped line counts."""

    def normalize(line):
        return _ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(doc_ids) >= min_documents
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return result


def components(rows, width, threshold) -> list[tuple]:
    """Return each row's id, shingle count and the minimum id in its connected component."""
    shingle_sets = [
        frozenset(shingles(re.findall(WORD_PATTERN, _ascii_lower(t or "")), width))
        for _, t in rows
    ]
    component_by_node = {node: {node} for node in shingle_sets if node}
    min_jaccard = Fraction(str(threshold))
    for left, right in combinations(list(component_by_node), 2):
        overlap = len(left & right)
        is_similar = overlap and overlap >= min_jaccard * (
            len(left) + len(right) - overlap
        )
        if is_similar and right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    ids_by_node = defaultdict(list)
    for (doc_id, _), node in zip(rows, shingle_sets):
        ids_by_node[node] += [] if doc_id is None else [doc_id]

    def get_component_id(node):
        return min(
            (
                doc_id
                for member in component_by_node[node]
                for doc_id in ids_by_node[member]
            ),
            default=None,
        )

    return [
        (row[0], len(node), get_component_id(node) if node else row[0])
        for row, node in zip(rows, shingle_sets)
    ]


def bytes_left(rows, window_size) -> list[tuple]:
    """Remove repeated substrings; return each row's id, removed spans and remaining bytes."""

    def iter_windows(data):
        return (
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        )

    counts = Counter(
        hash(w) for _, text in set(rows) for w in iter_windows((text or "").encode())
    )
    result = []
    for doc_id, text in rows:
        data, spans = (text or "").encode(), []
        for start, window in enumerate(iter_windows(data)):
            if counts[hash(window)] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        result.append(
            (
                doc_id,
                spans,
                b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            )
        )
    return result


def find_contained_items(rows, items, width, threshold) -> set[tuple]:
    """Return the document id, item id, item shingle count and shared shingle count per match."""

    def get_shingles(text):
        return shingles(re.findall(r"[^\W_]+", (text or "").lower()), width)

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := get_shingles(text))
    ]
    return {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles)
        >= Fraction(str(threshold)) * len(item_shingles)
    }


def quality_metrics(text: str | None) -> tuple:
    """Return word, word-character, symbol, duplicate-line and repeated-word counts.

    The final element indicates whether the text fails the quality rules.
    """
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def base_pii_spans(text: str | None) -> list[tuple]:
    """Return ``(kind, start, end)`` for email addresses, IP addresses, card and phone numbers."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        weighted = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
