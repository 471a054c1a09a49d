"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import functions as F

from wattmart.runtime import create_local_dataframe

COLUMNS = "doc_id bigint, text string, source string"
CONFLICTING_COLUMNS = "size score fingerprint start spans labels row node count queue bucket unwanted_id training epoch".split()


def random_text(seed, num_words):
    """Generate random text in which long word sequences are unlikely to repeat by chance."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Build document rows with nulls, blanks, a long text, a very long word, duplicates, and null or repeated IDs."""
    return [
        (-7, random_text(70, 30), "a"),
        (1001, None, "a"),
        (1002, "", None),
        (1003, " \t\r\n\v\f", "b"),
        (1004, random_text(71, 40_000), "b"),
        (1005, "x" * 30_000, "é"),
        (1006, "Ünï CODE 水 🙂\0 İ", None),
        (1007, random_text(72, 60), "a"),
        (1007, random_text(72, 60), "a"),
        (1008, random_text(72, 60), "b"),
        (1009, "first " + random_text(73, 20), "a"),
        (1009, "second " + random_text(74, 20), "a"),
        (None, random_text(75, 20), "a"),
        (2**62, random_text(70, 30), ""),
    ]


def frame(spark, rows):
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        create_local_dataframe(spark, rows, COLUMNS)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )


def texts_by_id(rows):
    """Map each non-null ID to one text, deduplicating the same way as operators that require unique IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, _ in rows if doc_id is not None)
    )


def tokenize(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().lower().split()]
