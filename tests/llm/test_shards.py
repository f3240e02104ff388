import zlib
from collections import Counter, defaultdict

from registrar.llm.shards import assign_shards, document_shards
from tests.llm.samples import ODD, documents


def check(rows, largest):
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    mean = sum(size.values()) / 16
    assert all(abs(size[s] - mean) <= 0.002 * mean + 2 * largest for s in range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_documents_table(spark, data_root):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = document_shards(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows)
    check(rows, max(r.size for r in rows))
    assert sorted(rows) == sorted(document_shards(spark, f"{data_root}/sf0.01").collect())


def test_one_text_may_fill_several_shards(spark):
    docs = documents(spark, ["copied text"] * 3000 + [f"text {i}" for i in range(3000)])
    check(assign_shards(docs).collect(), 12)


def test_odd_rows(spark):
    docs = documents(spark, ODD * 2, ids=[None, 1, 1, *range(17)])
    rows = assign_shards(docs).collect()
    assert len(rows) == 20 and rows[0].row.asDict().keys() == set(docs.columns)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0)).count() == 0
