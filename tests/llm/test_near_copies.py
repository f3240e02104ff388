import pytest

from registrar.llm.near_copies import drop_near_copies, near_copies
from tests.llm.samples import ODD, documents, words


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def brute(texts):
    """Groups by comparing all pairs."""
    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


@pytest.mark.parametrize("edits", [1, 3, 6])
def test_matches_all_pairs(spark, edits):
    texts = []
    for base in range(12):
        text = words(base, 150)
        for copy in range(1 + base):
            changed, new = list(text), words(1000 * base + copy, edits + 1)
            for k, place in enumerate(range(copy * 7, 150, 150 // edits)):
                changed[place] = new[k % len(new)]
            texts.append(" ".join(changed))
    got = {r.doc_id: r.group_id for r in near_copies(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_odd_rows(spark):
    docs = documents(spark, [*ODD, "word"], ids=[*range(10), None])
    rows = {r.doc_id: r for r in near_copies(docs).collect()}
    assert rows[3].group_size == 3 and rows[None].group_id == 3 and not rows[None].kept
    assert all(rows[i].kept and rows[i].group_size == 1 for i in (0, 1, 2, 5, 6, 7, 8, 9))
    assert near_copies(docs.limit(0)).count() == 0
    left = drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 1, 2, 3, 5, 6, 7, 8, 9}


def test_texts_with_repeated_phrases(spark):
    texts = []
    for k in range(30):
        text = words(k, 300)
        phrase = " ".join(text[:9])
        text[150:159] = words(500 + k, 9)
        texts += [" ".join(words(k, 300)), " ".join(text) + f" {phrase}" * 600]
    want = brute(texts)
    got = {r.doc_id: r.group_id for r in near_copies(documents(spark, texts)).collect()}
    assert all(got[i] in (i, g) for i, g in enumerate(want))
    assert sum(got[i] == i - 1 for i in range(1, 60, 2)) >= 0.9 * sum(want[i] == i - 1 for i in range(1, 60, 2)) > 25


def test_rows_are_dropped_not_ids(spark):
    one, two = (" ".join(words(s, 60)) for s in (1, 2))
    docs = documents(spark, [one, one, two, one], ids=[7, None, 7, None])
    assert sorted(r.text for r in drop_near_copies(spark, docs, "").collect()) == sorted([one, two])
