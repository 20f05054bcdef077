"""Groups of similar shingle sets against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np

from marketlake.llm.set_similarity import most_differences, similar_groups, tokens_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def wanted_groups(rows):
    """Id, set size and smallest id reachable, from all pairs."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), x in zip(rows, group) if x == g and i is not None), default=None) for g in group}
    return [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)]


def copies_with_changes():
    """Texts made up for the test: for each of some texts, copies with more and more words changed."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for size in (5, 8, 9, 12, 20, 35, 66, 130, 259, 300, 700):
        text = rng.choices(words, k=size)
        texts.append(text)
        for changes in range(1, 9):
            for _ in range(3):
                near = list(rng.choice(texts[-3:]))
                for _ in range(changes * size // 500):
                    near[rng.randrange(len(near))] = rng.choice(words)
                texts.append(near[: max(3, len(near) - rng.choice([0, 0, 1, size // 12]))])
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = copies_with_changes()
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    wanted = wanted_groups(rows)
    assert 40 < len({w[2] for w in wanted}) < len(rows) - 40
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_groups_of_odd_tables(docs, no_docs, rows):
    found = Counter(tuple(r) for r in similar_groups(docs).collect())
    assert found == Counter(wanted_groups([r[:2] for r in rows]))
    assert similar_groups(no_docs).count() == 0


def test_similar_sets_share_a_token():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        size = int(rng.integers(6, rng.choice([10, 40, 300])))
        one = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        gone = int(rng.integers(0, most_differences(size, 100 * size // 85, 85) + 1))
        new = int(rng.integers(0, most_differences(size, 100 * size // 85, 85) + 1))
        other = np.r_[one[gone:], rng.integers(0, 1 << 63, new, np.uint64)]
        if 100 * (size - gone) >= 85 * (size + new) and gone + new:
            assert np.intersect1d(tokens_of(np.sort(one), 85), tokens_of(np.sort(other), 85)).size
