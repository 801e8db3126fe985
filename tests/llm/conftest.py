"""Fixtures for the corpus operators."""

import random

import pyarrow.parquet as pq
import pytest


class TextGenerator:
    """Deterministic generator of synthetic text built from random syllables."""

    def __init__(self):
        self.random = random.Random(7)

    def words(
        self, count: int, consonants: str = "bdfgklmnprst", vowels: str = "aeiou"
    ) -> list[str]:
        def make_syllable():
            return self.random.choice(consonants) + self.random.choice(vowels)

        return [
            "".join(make_syllable() for _ in range(self.random.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count: int, *alphabet: str) -> str:
        return " ".join(self.words(count, *alphabet))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for word in self.words(num_edits):
            words[self.random.randrange(len(words))] = word
        return " ".join(words)


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator()


@pytest.fixture
def texts(frame):
    """Build a multi-partition DataFrame from rows of ``(doc_id, text)``."""
    return lambda rows: frame("doc_id long, text string", rows).repartition(3)


@pytest.fixture
def odd_rows(prose) -> list[tuple]:
    """Return edge-case rows.

    Covers null, empty and blank text, null and duplicate ids, a duplicate row and non-Latin text.
    """
    duplicate_row = (9004, prose.text(90))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n"),
        (None, None),
        (None, prose.text(80)),
        (None, prose.text(70)),
        (9003, prose.text(60)),
        (9003, prose.text(75)),
        duplicate_row,
        duplicate_row,
        (-5, "Привет, мир 😀 ÉCOLE\x00 ß x"),
    ]


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def table_rows(corpus_dir):
    """Read the given columns of a sample corpus table as tuples."""

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
        return list(zip(*(table[column].to_pylist() for column in columns)))

    return read_rows
