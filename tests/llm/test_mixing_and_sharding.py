"""Source mixes and shards meet their targets, on odd rows and on a whole pipeline run."""

import re
from collections import Counter, defaultdict

import corpus_pipeline
from marketlake.llm import mixing, sharding


def test_source_targets_share_the_excess():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 1000, "c": 0}, (1, 2, 3), 3)
    assert targets["a"] == 30 and targets["c"] == 0
    assert round(sum(targets.values())) == 2010 and round(targets["b"] / targets[None], 6) == 2


def test_mix_meets_targets(spark, docs, no_docs):
    rows = [(i, " ".join("w" * (1 + i % 9)), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing.mix_sizes(table)
    taken = Counter()
    for r in mixing.mixed_documents(table).collect():
        taken[r.source] += len(r.text.split())
    for share in mixing.plan_mix(sized):
        assert abs(taken[share.source] - share.target) <= 9
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs):
    rows = [(i, "same text" if i % 3 == 0 else "x" * (i % 50), "en") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    size, slots = Counter(), defaultdict(list)
    for r in sharding.shard_rows(table, 8).collect():
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 8 and max(size.values()) - min(size.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(docs, 8).count() == docs.count()
    assert sharding.shard_rows(no_docs, 8).count() == 0
    assert sharding.sharded_documents(docs, 3).columns == [*docs.columns, "shard"]


def test_pipeline_keeps_clean_documents(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    leaked = next(r for r in rows if r[1] and len(r[1].split()) > 60)
    passage = " ".join(leaked[1].split()[:30])
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard"]
    texts = {r.text for r in out.collect()}
    assert texts and leaked[1] not in texts
    assert all(re.search(r"[^\W\d_]", t) for t in texts)
