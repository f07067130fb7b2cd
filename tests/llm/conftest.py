"""Small document tables. All texts are made up for the tests."""

import pytest

WORDS = "amber basil cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow north opal pearl quartz ridge sable thorn".split()
LONG = " ".join(WORDS[(i * i + i // 7) % 20] + str(i % 13) for i in range(30_000))


def passage(seed: int, size: int = 60) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * (seed % 5 + 1)) % 20]}{(seed * i) % 97}" for i in range(size))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and columns whose names the operators might use themselves."""
    rows = [
        (1, passage(1), "en", "a"), (2, passage(1), "en", "a"), (2, passage(1), "en", "a"), (3, None, None, None),
        (4, "", "en", ""), (5, LONG, "de", "b"), (None, passage(2), "en", "b"), (6, " \t\n", "de", "a"), (7, passage(1) + " end", None, "c"),
        (8, "é", "fr", None), (9, passage(3), "fr", "c"),
    ]
    return spark.createDataFrame(
        [(*row, 1, 2, "x") for row in rows], "doc_id long, text string, lang string, source string, turn int, copies int, doc string"
    )
