import random

import xxhash

from registrar.llm.fingerprints import fingerprint, fingerprint_groups, linked_fingerprints
from tests.llm.samples import ODD, documents, words


def plain_fingerprint(text):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        found = found.replace(c, " ")
    found = [w for w in found.split(" ") if w]
    runs = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """Least number that steps of at most three bits reach, by comparing all."""
    label = {p: p for p in prints}

    def top(p):
        while label[p] != p:
            p = label[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {p: top(p) for p in prints}


def signed(n):
    return n - (1 << 64) if n >> 63 else n


def test_links_connect_what_comparing_all_connects(spark):
    draw = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        centre = draw.getrandbits(64)
        prints.add(centre)
        for _ in range(60):  # near the centre and near each other, in chains and dense groups
            near = draw.choice(sorted(prints)) if draw.random() < 0.5 else centre
            for _ in range(draw.randint(1, 5)):
                near ^= 1 << draw.randrange(draw.choice([4, 64]))
            prints.add(near)
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in linked_fingerprints(df).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    want = groups_of(prints)
    assert all(want[a] == want[b] for a, b in links)
    reached = {p: {p} for p in prints}
    for a, b in links:
        joined = reached[a] | reached[b]
        for p in joined:
            reached[p] = joined
    assert {p: min(reached[p], key=lambda q: q) for p in prints} == want


def test_groups_equal_comparing_all(spark):
    base = [words(s, 200) for s in range(8)]
    texts = []
    for k, text in enumerate(base * 6):
        changed = list(text)
        for i in range(k // 8):
            changed[(37 * i + k) % 200] = "Changed"
        texts.append(" ".join(changed))
    texts += [texts[0].upper(), None, "", " \n", "a b"]
    got = {r.doc_id: r for r in fingerprint_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    label = groups_of(set(prints))
    least = {}
    for i, p in enumerate(prints):
        least.setdefault(label[p], i)
    assert [got[i].component_id for i in range(len(texts))] == [least[label[p]] for p in prints]


def test_odd_rows(spark):
    assert [fingerprint(t) for t in ODD] == [plain_fingerprint(t) for t in ODD]
    docs = documents(spark, ODD, ids=[None, None, 1, 2, 2, *range(5, 10)])
    got = fingerprint_groups(docs).collect()
    assert len(got) == len(ODD)
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {1}
    assert fingerprint_groups(docs.limit(0)).count() == 0
