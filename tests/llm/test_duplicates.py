"""Exact duplicates, near duplicates and repeated spans against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.repeated_spans import remove_repeats, repeated_windows
from marketlake.llm.scratch import row_key
from marketlake.llm.simhash import first_of_each_group, near_duplicates
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def same(got, wanted):
    assert Counter(tuple(r) for r in got) == Counter(wanted)


def test_exact_duplicates(docs, no_docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    wanted = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        wanted += [(i, keep, len(ids), i is not None and i == keep, digest) for i in ids]
    same(exact_duplicates(docs).collect(), wanted)
    assert exact_duplicates(no_docs).count() == 0


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs, rows):
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, x in zip(rows, group) if x == g and r[0] is not None), default=None) for g in group}
    found = near_duplicates(docs, F.col("doc_id"), F.col("text")).collect()
    same([(r.key, r.fingerprint % (1 << 64), r.component) for r in found], [(r[0], p, least[g]) for r, p, g in zip(rows, prints, group)])
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert first_of_each_group(no_docs).count() == 0


def test_links_of_random_fingerprints(spark):
    import random

    from marketlake.llm.simhash import near_links

    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:60]:
        for bits in (1, 3, 4, 5):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in near_links(spark.createDataFrame(signed, "print long"), 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            x, y = root[a], root[b]
            root = {p: x if r == y else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    assert groups(links) == groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])


def test_repeated_spans(docs, no_docs, rows):
    texts = [WORD.findall(r[1] or "") for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    wanted = []
    for r, words in zip(rows, texts):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        wanted.append((r[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sum(w[2] for w in wanted) > 300
    same(remove_repeats(docs).collect(), wanted)
    assert remove_repeats(no_docs).count() == 0


def test_crowded_nodes_find_the_same_windows(docs):
    def starts(crowded_rows):
        found = repeated_windows(docs, row_key(F.col("doc_id"), F.col("text")), F.col("text"), 35, crowded_rows)
        return {(r.key, r.start + i) for r in found.collect() for i in range(r.n)}

    assert starts(2) == starts(100_000)


def test_windows_with_equal_hashes_but_other_words_stay(spark):
    # words made up for the test so that both sequences have the same 64-bit hash and meet at one node
    shared = [f"w{i}" for i in range(31)]
    one, other = (" ".join([*shared, *end.split()]) for end in ("x411 x44 x1786 x781", "x417 x2064 x1246 x846"))

    def removed(texts, crowded_rows):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = repeated_windows(table, F.col("doc_id"), F.col("text"), 35, crowded_rows)
        return {(r.key, r.start + i) for r in found.collect() for i in range(r.n)}

    for crowded_rows in (1, 100_000):
        assert removed([one, other], crowded_rows) == set()
        assert removed([one, other, one], crowded_rows) == {(0, 0), (2, 0)}
        assert removed([one, one, other], crowded_rows) == {(0, 0), (1, 0)}
        assert removed([one, other, one, other], crowded_rows) == {(i, 0) for i in range(4)}
    table = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string")
    assert {r.n_removed for r in remove_repeats(table).collect()} == {0}
