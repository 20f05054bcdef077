"""Token counts of whole texts from the pieces of their distinct pre-tokens."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlake.llm.scratch import row_key, saved

COMMON_PRE_TOKENS = 500_000
COUNTER_SIZE = 300_000

# A pre-token is a run without spaces, with the spaces before it; a line break stands alone.
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")


def pre_tokens(text: str) -> list[str]:
    """Parts of a text that the model encodes independently of each other.

    The model puts a space before a text and writes spaces as U+2581.
    """
    return PRE_TOKEN.findall(" " + text.replace("▁", " ")) if text else []


def check_model(model: SentencePieceProcessor) -> None:
    """Refuse a model whose pieces could cross the border between two pre-tokens."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any("\n" in p or re.search("[^▁]▁", p) for p in pieces) or model.encode("a  b ", out_type=str)[-1][-1:] != "▁":
        raise ValueError("the model joins words or drops white space, so its tokens can't be counted by pre-token")


def _least_frequency(pieces: DataFrame) -> int:
    """The frequency from which pre-tokens are common: the least that ``COMMON_PRE_TOKENS`` or fewer reach.

    It comes from a histogram whose bins are up to an eighth of their frequency wide.
    """
    least = F.expr("n - n % shiftleft(1L, greatest(int(floor(log2(n))) - 3, 0))").alias("least")
    found, common = 0, 2**63 - 1
    for start, count in sorted(map(tuple, pieces.groupBy(least).count().collect()), reverse=True):
        found += count
        if found > COMMON_PRE_TOKENS:
            break
        common = start
    return common


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of each text under a SentencePiece model, without any added token.

    Each distinct pre-token of the corpus is encoded once. Documents are summed from their
    own pre-token frequencies: the most frequent pre-tokens, at most 500,000 of them, are
    looked up where the document is read, and the rest are joined. No id is
    kept. Returns the id column, ``n_bytes`` and ``n_tokens``, one row per input row;
    a null text counts as empty and has no tokens.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        proto = file.read()
    check_model(SentencePieceProcessor(model_proto=proto))
    shared_model = spark.sparkContext.broadcast(proto)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["part", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pre_tokens(text.as_py() or ""))
                if len(seen) > COUNTER_SIZE:
                    yield flushed(seen)
                    seen.clear()
        yield flushed(seen)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=shared_model.value)
        before = len(model.encode("\n"))
        for batch in batches:
            parts = ["\n" + p for p in batch.column(0).to_pylist()]
            pieces = [len(ids) - before for ids in model.encode(parts, num_threads=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(pieces, pa.int64())], ["part", "n", "pieces"])

    parts = docs.select(text_col).mapInArrow(frequencies, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    pieces = saved(parts.mapInArrow(encode, "part string, n long, pieces long"), "pieces")
    common = pieces.where(F.col("n") >= _least_frequency(pieces)).select("part", "pieces").toArrow()
    known = dict(zip(common.column(0).to_pylist(), common.column(1).to_pylist(), strict=True))
    shared_known = spark.sparkContext.broadcast(known)

    def common_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = shared_known.value.get
        for batch in batches:
            sums = pa.array([sum([look(p, 0) for p in pre_tokens(t.as_py() or "")]) for t in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["id", "key", "n_bytes", "common"])

    def rare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = shared_known.value
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
            found = ((k, p, n) for k, t in rows for p, n in Counter(p for p in pre_tokens(t.as_py() or "") if p not in look).items())
            while some := list(islice(found, 50_000)):
                keys, own, counts = zip(*some, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(own, pa.string()), pa.array(counts, pa.int64())], ["key", "part", "n"])

    key = row_key(F.col(id_col), F.col(text_col)).alias("key")
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), key, n_bytes, F.col(text_col).alias("text"))
    sums = texts.mapInArrow(common_tokens, f"id {id_type}, key long, n_bytes long, common long")
    rare = texts.select("key", "text").mapInArrow(rare_parts, "key long, part string, n long")
    rare = rare.join(pieces.select("part", "pieces"), "part").groupBy("key").agg(F.sum(F.col("n") * F.col("pieces")).alias("rare"))
    # Rows that repeat both id and text share a key, and with it the sum over all of them.
    copies = docs.select(key).groupBy("key").agg(F.count("*").alias("copies"))
    rare = rare.join(copies, "key").select("key", F.expr("rare div copies").alias("rare"))
    return sums.join(rare, "key", "left").select(
        F.col("id").alias(id_col), "n_bytes", (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_tokens")
    )
