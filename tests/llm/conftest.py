import random

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, key string, size string, node string, id string, "
    "rank string, mix string, words string, doc string, hits string, found string"
)


def _rows():
    """Documents made up for the tests: copies, near copies, null and empty values, repeated rows and one long text."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "tur", "ésa") for b in ("ne", "ra", "st", "vo", "xi", "ß")]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    passage, text = some(60), some(90)
    texts = [some(rng.randrange(1, 120)) for _ in range(40)]
    texts += [text, text.upper(), text, text.replace("\u00e9", "E"), text + " end", "x " + text]
    texts += [f"{some(20)} {passage} {some(9)}", f"{passage}\n{some(30)}", f"{passage} {some(3)} {passage}"]
    texts += [None, "", "  \t\n ", "123 !?", "one", "É é", "a\u00a0b\u3000c", some(40_000)]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "b", "b", None])) for i, t in enumerate(texts)]
    rows += [rows[40], rows[3], (None, text, "en", "a"), (None, None, None, None), (7, "same id, other text", "en", "b")]
    return [(*r, *["clash"] * 10) for r in rows]


@pytest.fixture(scope="session")
def rows():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
