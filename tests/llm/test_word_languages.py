import numpy as np
from itertools import product

from registrar.llm.word_languages import document_languages, fit, forward_backward, identify, keep_languages, learn, text_languages
from tests.llm.samples import ODD, documents, words


def test_forward_backward_matches_all_paths():
    draw = np.random.default_rng(3)
    emission, transitions = draw.normal(size=(4, 2, 3)), draw.normal(size=(3, 3))
    there = np.array([[1, 1], [1, 1], [1, 0], [1, 0]], bool)
    chance, moves = forward_backward(emission, there, transitions)
    total = np.zeros((3, 3))
    for chain, length in ((0, 4), (1, 2)):
        want, all_paths, pairs = np.zeros((length, 3)), 0, np.zeros((3, 3))
        for path in product(range(3), repeat=length):
            p = np.exp(sum(emission[t, chain, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            all_paths += p
            want[np.arange(length), path] += p
            for a, b in zip(path, path[1:]):
                pairs[a, b] += p
        total += pairs / all_paths
        assert np.allclose(chance[:length, chain], want / all_paths)
    assert np.allclose(moves, total)


def test_held_out_accuracy(spark, data_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, f"{data_root}/sf0.01").collect()]
    assert len(rows) == len(truth)
    tested = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_words_of_texts_that_switch():
    one, two = (lambda s: " ".join(words(s, 60, "abcdelm"))), (lambda s: " ".join(words(s, 60, "nopqrst")))
    model = fit([f(s) for s in range(30) for f in (one, two)], ["one", "two"] * 30)
    text = " ".join(one(99).split()[:20] + two(98).split()[:20])
    share, chance = text_languages(model, [text, None])
    assert abs(share[0, 0] - 0.5) < 0.05 and chance[:18, 0].min() > 0.5 and chance[22:, 1].min() > 0.5


def test_odd_rows(spark):
    docs = documents(spark, ODD, ids=[None, 1, 1, *range(3, 10)], langs=["en", None, "en", "en", "de", None, "de", "en", None, "en"])
    rows = {r.row.id: r for r in identify(docs, learn(docs)).collect()}
    assert len(rows) == 10 and all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (0, 1, 2, 7))
    assert all(rows[i].lang_pred in ("en", "de") for i in (3, 4, 5, 6, 8, 9))
    unlabelled = docs.where("lang IS NULL")
    assert {r.lang_pred for r in identify(unlabelled, learn(unlabelled)).collect()} == {"und"}
    assert identify(docs.limit(0), learn(docs.limit(0))).count() == 0
    assert keep_languages(spark, docs, "").columns == docs.columns


def test_texts_that_switch_languages_stay(spark):
    letters = {"one": "abcdelm", "two": "nopqrst", "three": "uvwxyz"}
    known = [(" ".join(words(s, 60, l)), name) for s in range(30) for name, l in letters.items()]
    mixed = " ".join(" ".join(words(99, 20, l)) for l in letters.values())
    docs = documents(spark, [t for t, _ in known] + [mixed, "123 456"], langs=[n for _, n in known] + [None, None])
    left = {r.text for r in keep_languages(spark, docs, "").collect()}
    assert mixed in left and "123 456" not in left and len(left) == len(known) + 1
