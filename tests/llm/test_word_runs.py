"""Runs of repeated words against a search of every place and period."""

import random

from marketlake.llm.queries import repeated_word_runs
from marketlake.llm.word_runs import collapse_runs


def runs_in(words):
    """(start, length, period) of every run, by comparing all words one period apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words):
    again = {i for s, n, p in runs_in(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def some_texts():
    """Texts made up for the test: few words in any order, most with a stretch that repeats from some place on."""
    rng = random.Random(11)
    texts = []
    for _ in range(400):
        words = rng.choices("abcdefghijklmnopqrst"[: rng.choice([1, 2, 3, 20])], k=rng.randrange(rng.choice([8, 60, 300])))
        if words and rng.random() < 0.7:
            first, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 5 + 2)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_search_of_all_periods(spark):
    texts = some_texts() + [None, "", " \n ", "na " * 5, "na " * 6, "ah oh " * 9, "x y z " * 30_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in collapse_runs(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        assert [tuple(r) for r in found[i].runs] == runs_in(words), text
        assert found[i].collapsed == collapsed(words)
    last = found[len(texts) - 1]
    assert [tuple(r) for r in last.runs] == [(0, 90_000, 3)] and last.collapsed == "x y z"
    assert sum(len(r.runs) for r in found.values()) > 200


def test_runs_of_odd_tables(docs, no_docs, rows):
    assert sorted(str(r.doc_id) for r in collapse_runs(docs).collect()) == sorted(str(r[0]) for r in rows)
    assert collapse_runs(no_docs).count() == 0


def test_strongest_run(spark):
    texts = ["a a a a a a b c b c b c b c b c b c b c", "b " * 6 + "x " + "c " * 6, "plain words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r)[:6] for r in repeated_word_runs(table).orderBy("doc_id").collect()]
    assert found == [(0, 2, 6, 14, 2, 7000), (1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None)]
