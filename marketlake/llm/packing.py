"""Token ids in fixed-width bit-packed blocks."""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.scratch import saved

BLOCK_IDS = 1 << 16
CACHED_WORDS = 100_000
CACHED_PIECES = 400_000
ENCODED_WORDS = 2_000
CACHED_WORD_CHARS = 40
BLOCK_SCHEMA = "shard int, block int, first long, bits int, doc_ids array<long>, sizes array<long>, packed binary"

# White space that this tokenizer's normalizer and split pattern both treat as a gap between words.
GAPS = re.compile(r"[\x09-\x0D]")

# Characters that composing leaves alone and that lower-case one by one.
LATIN = [chr(c) for c in range(0x180)]
NOT_LATIN = re.compile(f"[^{LATIN[0]}-{LATIN[-1]}]")

# The rules of a tokenizer that lower-cases and then takes words, single digits and runs of marks as pieces.
LOWER_CASED = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS_DIGITS_MARKS = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": PIECES}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest bit first and without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a packed block; only their own bytes are touched."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype(np.uint32)
    low = start * bits
    own = np.frombuffer(packed, np.uint8)[low // 8 : (low + count * bits + 7) // 8]
    flat = np.unpackbits(own, bitorder="little")[low % 8 : low % 8 + count * bits].reshape(count, bits)
    return flat @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for all tasks of a Python worker, used on one thread: each new one, and each thread, would hold memory of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def latin_pieces(definition: str) -> re.Pattern | None:
    """The tokenizer's own pattern of pieces, for lower-cased Latin text; None for a tokenizer with other rules."""
    rules = json.loads(definition)
    if rules["normalizer"] != LOWER_CASED or rules["pre_tokenizer"] != WORDS_DIGITS_MARKS:
        return None
    pattern = PIECES.replace(r"\s", r"\t-\r \x85\xa0")
    for group in "LN":
        pattern = pattern.replace(rf"\p{{{group}}}", "".join(c for c in LATIN if unicodedata.category(c)[0] == group))
    return re.compile(pattern)


class PieceIds(dict):
    """Ids of pieces that the tokenizer cuts no further, looked up in its model at first sight and then remembered."""

    def __init__(self, model: Model):
        self.model = model
        self.older: dict[str, bytes] = {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {ord(c): level.pre_tokenize_str(c)[0][0] for c in {*LATIN, *"".join(LATIN).lower()}}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("I", [t.id for t in self.model.tokenize(piece.translate(self.as_bytes))]).tobytes()
        if len(piece) <= CACHED_WORD_CHARS:
            self[piece] = ids
        return ids

    def forget_rare(self) -> None:
        """Once full, keep only what is asked for again before it is full the next time."""
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts through a tokenizer that never joins words, remembering the ids of common words.

    Latin text is cut into the tokenizer's own pieces, so that a word is known whatever its case and the marks
    around it. Other text, and text that holds a special token, is cut at white space only.
    """

    def __init__(self, definition: str):
        self.tokenizer = word_tokenizer(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.latin = latin_pieces(definition)
        self.pieces = PieceIds(self.tokenizer.model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        latin = [self.is_latin(t) for t in texts]
        others = iter(self.encode_words([t for t, is_latin in zip(texts, latin, strict=True) if not is_latin]))
        ids = [self.encode_latin(t) if is_latin else next(others) for t, is_latin in zip(texts, latin, strict=True)]
        self.pieces.forget_rare()
        return ids

    def is_latin(self, text: str) -> bool:
        return self.latin is not None and not NOT_LATIN.search(text) and not any(s in text for s in self.special)

    def encode_latin(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.latin.findall(text.lower()))), np.uint32)

    def encode_words(self, texts: list[str]) -> list[np.ndarray]:
        split = [GAPS.sub(" ", t).split(" ") for t in texts]
        new = list({w for words in split for w in set(words) if w not in self.known})
        for begin in range(0, len(new), ENCODED_WORDS):
            some = new[begin : begin + ENCODED_WORDS]
            coded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(some, coded, strict=True))
        ids = [np.frombuffer(b"".join([self.known[w] for w in words]), np.uint32) for words in split]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        for w in new:
            if len(w) > CACHED_WORD_CHARS:
                self.known.pop(w, None)
        return ids


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that each task knows the words of those before it."""
    return WordEncoder(definition)


def write_packed(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all texts and write them as packed blocks in ascending order of the id column.

    Every id takes as many bits as the vocabulary needs. A block holds whole documents,
    about 65,536 ids, with the sizes of its documents; ``first`` is the position of
    its first id in its shard. The blocks are rows of a Parquet table, which Spark
    commits task by task, so a lost executor leaves no half-written block and any store
    that Spark reaches will do. A null text counts as empty and holds the end id only.
    Rows that repeat an id are all kept, and rows without one come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    bits = max(1, (max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        coded: list[np.ndarray] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(coded)
            row = [shard, block, first, bits, list(doc_ids), [len(c) for c in coded], pack(ids, bits)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "block", "first", "bits", "doc_ids", "sizes", "packed"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(np.append(ids, np.uint32(end_id)))
                    waiting += len(ids) + 1
                    if waiting >= BLOCK_IDS:
                        yield flush()
                        block, first, waiting = block + 1, first + waiting, 0
                        doc_ids.clear()
                        coded.clear()
        if coded:
            yield flush()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(blocks, BLOCK_SCHEMA), "packed_tokens")


def with_starts(packed: DataFrame) -> DataFrame:
    """Packed blocks with ``start``, the number of ids in all shards and blocks before."""
    sizes = packed.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return packed.join(offsets, "shard").withColumn("start", F.col("offset") + F.col("first"))


def read_packed(packed: DataFrame) -> DataFrame:
    """Per document of the packed blocks: ``doc_id``, ``start``, ``n_tokens`` and a CRC-32 of its ids as 4-byte numbers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                offsets = np.cumsum(sizes) - sizes
                ids = unpack(row["packed"], row["bits"], 0, int(sizes.sum())).astype("<u4")
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(offsets.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + offsets), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    blocks = with_starts(packed).select("start", "bits", "doc_ids", "sizes", "packed")
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_ids(spark: SparkSession, packed: DataFrame, start: int, count: int) -> np.ndarray:
    """The ids at positions ``start`` to ``start + count`` of the whole table, read from the blocks that hold them."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    rows = with_starts(packed).where((F.col("start") < start + count) & (F.col("start") + size > start)).orderBy("start").collect()
    parts = []
    for r in rows:
        low, high = max(0, start - r.start), min(sum(r.sizes), start + count - r.start)
        parts.append(unpack(bytes(r.packed), r.bits, low, high - low))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
