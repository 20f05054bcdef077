"""Languages, chat examples, benchmark passages, packed ids and token counts."""

import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import chat, decontamination, language, packing, token_counts


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_languages_and_mixtures(spark, docs, no_docs):
    # sentences made up for the test
    english = "the cat sat on the mat with a hat and then the dog came in through the door of the house "
    german = "der hund und die katze sind nicht im haus sondern auf der strasse vor dem alten bahnhof "
    labelled = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (None, "en"), ("x", None)], "text string, lang string")
    profiles = language.fit_profiles(labelled, F.col("text"), F.col("lang"))
    texts = [(1, english), (2, german), (3, english + german), (4, None), (5, "12 !?")]
    found = {r.doc_id: r.language for r in language.identify(spark.createDataFrame(texts, "doc_id int, text string"), profiles).collect()}
    assert [found[i].lang for i in (1, 2, 4, 5)] == ["en", "de", "und", "und"]
    assert sorted(found[3].languages) == ["de", "en"] and 0.4 < found[3].share < 0.65
    assert language.identify(docs, profiles).count() == docs.count()
    untrained = language.fit_profiles(no_docs, F.col("text"), F.col("lang"))
    assert {r.language.lang for r in language.identify(docs, untrained).collect()} == {"und"}


def test_language_stage_keeps_mixtures_and_unlabelled_corpora(spark):
    # sentences made up for the test
    english = "the cat sat on the mat with a hat and then the dog came in through the door of the house "
    german = "der hund und die katze sind nicht im haus sondern auf der strasse vor dem alten bahnhof "
    french = "le chat est assis sur la chaise et puis le chien arrive par la porte de notre maison rouge "
    rows = [(1, english * 9, "en"), (2, german * 9, "de"), (3, french * 9, "fr"), (4, english + german + french, None)]
    table = spark.createDataFrame([*rows, (5, "12 !?", None), (6, None, "en")], "doc_id int, text string, lang string")
    for docs in (table, table.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.keep_identified(spark, docs, "")
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]


def test_chat_examples_round_trip(spark):
    # turns made up for the test, some with the template's own marks in them
    odd = "\\</turn>\n<turn>user<says> <\\says> </turn>"
    turns = [(1, 1, "assistant", odd), (1, 0, "user", odd), (1, 2, "user", None), (1, 3, "assistant", "b"), (2, None, None, "z"), (2, 5, "assistant", "")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id int, turn int, role string, text string, turns string")
    examples = chat.training_examples(table)
    assert Counter(r.conv_id for r in examples.collect()) == {1: 2, 2: 2}
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", odd), ("assistant", odd), ("user", ""), ("assistant", "b")]
    assert back[1].learnt == odd + "b"
    assert [tuple(t) for t in back[2].turns] == [("assistant", ""), ("", "z")] and back[2].learnt == ""
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_benchmark_passages(spark, docs, no_docs):
    item = [f"w{i}" for i in range(20)]
    swapped = ["new" if i in (4, 11, 17) else w for i, w in enumerate(item)]
    inserted = [*item[:7], "more", *item[7:]]
    broken = ["new" if i % 4 == 0 else w for i, w in enumerate(item)]
    texts = {1: item, 2: swapped, 3: inserted, 4: broken, 5: item[8:], 6: item[:8]}
    rows = [(i, "some words before, " + " ".join(t).upper() + "! and after") for i, t in texts.items()] + [(7, None), (None, " ".join(item))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short")], "item_id int, text string")
    table = spark.createDataFrame([*rows, rows[0]], "doc_id int, text string")
    found = decontamination.contaminated(table, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 1), (5, 1)]
    assert {r.doc_id: r.start for r in found}[1] == 3
    assert sorted(r.doc_id for r in decontamination.without_contaminated(table, benchmark).collect()) == [4, 6, 7]
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert decontamination.contaminated(no_docs, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_without_an_id(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(12)) for c in "ab")
    benchmark = spark.createDataFrame([(None, one), (None, other), (1, one)], "item_id int, text string")
    table = spark.createDataFrame([(1, f"{one} and {other}"), (2, other), (3, "clean " * 12)], "doc_id int, text string")
    found = Counter((r.doc_id, r.item_id, r.start) for r in decontamination.contaminated(table, benchmark).collect())
    assert found == {(1, None, 0): 1, (1, None, 13): 1, (1, 1, 0): 1, (2, None, 0): 1}
    assert [r.doc_id for r in decontamination.without_contaminated(table, benchmark).collect()] == [3]


def test_short_and_unspaced_benchmark_items(spark):
    # items made up for the test; the documents hold them with a fifth of the words replaced at most
    items = {n: [f"{n}w{i}" for i in range(n)] for n in range(1, 14)} | {20: list("今天天气很好我们去公园")}
    benchmark = spark.createDataFrame([(n, ("" if n == 20 else " ").join(w)) for n, w in items.items()], "item_id int, text string")
    rows, wanted = [], set()
    for n, words in items.items():
        for gone in combinations(range(len(words)), len(words) // 5 if len(words) > 4 else 0):
            text = ["新" if n == 20 and i in gone else "new" if i in gone else w for i, w in enumerate(words)]
            wanted.add((len(rows), n))
            rows.append((len(rows), f"before {('' if n == 20 else ' ').join(text)} after"))
    rows += [(-1, "2w0 2w2 3w0 3w1 4w0 4w1 4w3"), (-2, "今天我们")]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted


def test_short_benchmark_items_leave_longer_texts(spark):
    # items and documents made up for the test
    benchmark = spark.createDataFrame([(1, "yes"), (2, "A"), (3, "seven words are not enough for this")], "item_id int, text string")
    texts = ["Yes, we went home by train today", "a quite unrelated text", "Yes!", "so seven words are not enough for this one", "seven words are not enough for this"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert sorted(r.doc_id for r in decontamination.without_contaminated(table, benchmark).collect()) == [0, 1, 3]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_bit_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, np.uint64).astype(np.uint32)
    packed = packing.pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    for start, count in ((0, 1001), (13, 500), (1000, 1), (5, 0)):
        assert (packing.unpack(packed, bits, start, count) == ids[start : start + count]).all()


def test_remembered_words():
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    # words made up for the test: marks, contractions, control strings, and long ones in both cases
    texts = ["", "Word, word &&& Naïve... don't DON'T' it's' ΣΑΣ. e\u0301, É≠\u0338 x_y- 12,3", "<|endoftext|>. <|endoftext |> endoftext|>"]
    texts += [f"{'Y' * 50} {'y' * 50} {'Y' * 50}.,", "word\u0085, WORD\u3000!"]
    with open(file, encoding="utf-8") as definition:
        encoder = packing.WordEncoder(definition.read())
    for _ in range(2):
        assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in model.encode_batch(texts, add_special_tokens=False)]
    assert max(map(len, encoder.known)) <= packing.CACHED_WORD_CHARS


def test_a_latin_word_is_remembered_once_for_all_its_forms():
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    with open(file, encoding="utf-8") as definition:
        encoder = packing.WordEncoder(definition.read())
    encoder.encode(["Été, été; ÉTÉ.", "(été) it's"])
    assert set(encoder.pieces) == {"été", ",", ";", ".", "(", ")", "it", "'s"}

    # every Latin character between letters, digits and marks
    texts = [before + c + after for c in packing.LATIN for before in ("a", "1", "-", "'", " ") for after in ("b", "2", "!", "'s", "")]
    wanted = Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in encoder.encode(texts)] == [e.ids for e in wanted]


def test_packed_ids(spark, docs, no_docs, rows):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(file)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    wanted, every = [], []
    for r in ordered:
        ids = [*model.encode(r[1] or "", add_special_tokens=False).ids, 2]
        wanted.append((r[0], len(every), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        every += ids
    packed = packing.write_packed(docs, file, 2)
    assert sorted(map(tuple, packing.read_packed(packed).collect()), key=lambda r: r[1]) == wanted
    assert packing.read_ids(spark, packed, 1000, 2000).tolist() == every[1000:3000]
    assert packing.read_packed(packing.write_packed(no_docs, file, 2)).count() == 0


def test_token_counts(docs, no_docs, rows, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    wanted = Counter((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, file).collect())) == wanted
    for common in (0, 20):
        monkeypatch.setattr(token_counts, "COMMON_PRE_TOKENS", common)
        assert Counter(map(tuple, token_counts.count_tokens(docs, file).collect())) == wanted
    assert token_counts.count_tokens(no_docs, file).count() == 0
