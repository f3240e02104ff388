import math

import numpy as np

from registrar.llm.vector_codes import compressed_vectors, cover_tree, nearest, squares

SCHEMA = "vec_id long, embedding array<float>, label int, row string, vector string, code string"


def vectors(spark, rows, labels=None):
    labels = labels or [0] * len(rows)
    return spark.createDataFrame([(i, v, l, "x", "y", "z") for (i, v), l in zip(rows, labels)], SCHEMA)


def plain_codes(rows, parts, entries, rounds):
    """Every distance compared, with Python's own whole numbers."""
    rows = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min(range(len(books[p])), key=lambda e: (away(v[p], books[p][e]), e)) for p in range(parts)]
                      for i, v in cut.items()}
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                held = [cut[i][p] for i in cut if found[i][p] == e]
                if held:
                    books[p][e] = [sum(c) // len(held) for c in zip(*held)]
    found = assign()
    return {i: ("".join(f"{e:02x}" for e in found[i]), sum(away(v[p], books[p][found[i][p]]) for p in range(parts)))
            for i, v in cut.items()}, books


def test_codes_equal_comparing_every_distance(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(5, 8)) * 0.3
    rows = [(i * 3, (centres[i % 5] + draw.normal(size=8) * 0.02 * (i % 7)).tolist()) for i in range(400)]
    rows += [(5000 + i, rows[i][1]) for i in range(20)]  # equal vectors
    labels = [None if i % 3 == 0 else i % 2 for i in range(len(rows))]
    codes, books = compressed_vectors(vectors(spark, rows, labels), parts=4, entries=16, rounds=3)
    want, want_books = plain_codes(rows, 4, 16, 3)
    got = {r.vec_id: r for r in codes.collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert books.tolist() == want_books
    for label in (None, 0, 1):
        members = [i for (i, _), l in zip(rows, labels) if l == label]
        assert {got[i].label_error for i in members} == {sum(want[i][1] for i in members)}


def test_whole_subtrees_are_assigned_at_once():
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.integers(-20, 20, (300, 6)) + 5000 * k for k in range(3)])
    entries = np.array([[0] * 6, [5000] * 6, [10000] * 6, [5000] * 6])
    tree = cover_tree(points)
    begin, end, entry = nearest(tree, points, entries)
    assert len(begin) < 10
    got = {i: e for a, b, e in zip(begin, end, entry) for i in tree.order[a:b]}
    assert got == {i: i // 300 for i in range(900)}  # ties go to the lower entry
    assert (squares(points[:5], points[:5]) == ((points[:5, None] - points[None, :5]) ** 2).sum(2)).all()


def test_odd_rows(spark):
    good = [0.5, -0.25, 0.125, 1.0]
    rows = [(1, good), (1, good), (2, None), (3, [0.1, None, 0.1, 0.1]), (4, [float("nan")] * 4),
            (5, [float("inf"), 0.0, 0.0, 0.0]), (None, good), (6, [0.5]), (7, [])]
    got = compressed_vectors(vectors(spark, rows))[0].collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 6, 7] and all(r.error == 0 for r in got)
    assert compressed_vectors(vectors(spark, rows[:1]).limit(0))[0].count() == 0
