import math

import pytest
from pyspark.sql import functions as F

from registrar.llm import top_scores as module
from registrar.llm.top_scores import nearest_embeddings, top_scores


def brute(rows, is_query, k=10):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(1024 * x) for x in v]
    out = []
    for q in filter(is_query, whole):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_matches_all_products(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()
    got = sorted(tuple(r) for r in nearest_embeddings(spark, f"{data_root}/sf0.01").collect())
    assert got == brute([tuple(r) for r in rows], lambda i: i % 100 == 0)


@pytest.mark.parametrize("block", [2, 128])
def test_ties_odd_vectors_and_small_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(module, "SHARD", 16)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 3), 1.0, -0.0005 * (i % 5)]) for i in range(60)]
    rows += [(60, None), (61, []), (62, [nan, 1.0, 1.0]), (63, [1.0, None, 0.0]), (64, [inf, 0.0, 0.0]), (65, [2.0]),
             (None, [9.0, 9.0, 9.0]), (7, rows[7][1]), (66, [70000.0, -70000.0, 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, query_id string")
    got = sorted(tuple(r) for r in top_scores(df, F.col("vec_id") % 5 == 0).collect())
    assert got == brute(rows, lambda i: i % 5 == 0)
    assert top_scores(df.limit(0), F.lit(True)).count() == 0
