import random
import re

from registrar.llm.common import read_table
from registrar.llm.repeated_lines import drop_repeats, without_repeats
from tests.llm.samples import ODD, documents, words


def texts(df):
    return {r.row.id: r.row.text for r in df.collect()}


def test_later_passages_go_and_the_rest_stays(spark):
    sentence = lambda seed, n=12: " ".join(words(seed, n)).capitalize() + ". "
    passage = "".join(sentence(s) for s in range(5))
    own = [sentence(100 + i) + sentence(200 + i) for i in range(4)]
    docs = documents(spark, [own[0] + passage + own[1], own[2] + passage, passage + own[3], own[0][:50]])
    got = texts(without_repeats(docs))
    assert got[0] == own[0] + passage + own[1] and got[1] == own[2] and got[2] == own[3] and got[3] == own[0][:50]


def test_inner_part_of_a_passage_inside_a_line(spark):
    inner = "".join(" ".join(words(s, 9)) + ". " for s in range(9))
    a, b = (" ".join(words(s, 9)) + " First one. " + inner + "Last " + " ".join(words(s + 1, 9)) for s in (50, 60))
    got = texts(without_repeats(documents(spark, [a, b])))
    assert got[0] == a and inner[:60] not in got[1] and got[1].startswith(b[:40])


def test_passages_that_begin_and_end_inside_sentences(spark):
    cut = " ".join(words(1, 25)) + ". " + " ".join(words(2, 26))
    a, b, c, d = (" ".join(words(s, 15)) for s in (20, 30, 40, 50))
    docs = documents(spark, [f"{a} {cut} {b}. ", f"{c} {cut} {d}. ", f"{d[:9]}\n{cut}"])
    got = texts(without_repeats(docs))
    assert got == {0: f"{a} {cut} {b}. ", 1: f"{c} {d}. ", 2: f"{d[:9]}\n"}


def test_copies_and_repeats_in_one_text(spark):
    line = " ".join(words(7, 30)) + "\n"
    docs = documents(spark, [line * 5, line, "short\nshort\n", "short\n"])
    got = texts(without_repeats(docs))
    assert got == {0: line, 1: "", 2: "short\nshort\n", 3: "short\n"}
    left = {r.id for r in drop_repeats(spark, docs, "").collect()}
    assert left == {0, 2, 3}


def test_odd_rows(spark):
    docs = documents(spark, ODD, ids=[None, None, 1, 2, 2, *range(5, 10)])
    got = texts(without_repeats(docs))
    assert len(got) == len(ODD)
    assert all(got[i] == t for i, t in enumerate(ODD[:8]))
    same = documents(spark, [line := " ".join(words(3, 60))] * 2, ids=[4, 4])
    assert texts(without_repeats(same)) == {0: line, 1: line}  # one document, twice
    assert without_repeats(docs.limit(0)).count() == 0
    assert drop_repeats(spark, docs, "").columns == docs.columns


def test_full_copies_leave_no_short_end(spark):
    text = " ".join(words(1, 40)) + ". Short end. Of it."
    docs = documents(spark, [text, text, text + " " + " ".join(words(2, 5))])
    left = {r.id: r.text for r in drop_repeats(spark, docs, "").collect()}
    assert left == {0: text, 2: " ".join(words(2, 5))}


def plain_repeats(texts, min_chars=120):
    """Pieces in a run of at least ``min_chars`` characters that occurs earlier,
    found by looking up the shortest runs from and up to every piece."""
    cut = [re.findall(r"[^ \t-\r]{1,8}", t or "") for t in texts]
    seen, gone = {}, [set() for _ in texts]
    for doc, pieces in enumerate(cut):
        runs = set()
        for a in range(len(pieces)):
            size, b = len(pieces[a]), a
            while size < min_chars and b + 1 < len(pieces):
                b += 1
                size += 1 + len(pieces[b])
            if size >= min_chars:
                runs.add((a, b))
            size, b = len(pieces[a]), a
            while size < min_chars and b:
                b -= 1
                size += 1 + len(pieces[b])
            if size >= min_chars:
                runs.add((b, a))
        for a, b in sorted(runs):
            where = seen.setdefault(" ".join(pieces[a : b + 1]), (doc, b))
            if where[0] < doc or where[1] < a:
                gone[doc] |= set(range(a, b + 1))
    return gone


def deleted(df):
    return {r.row.doc_id: {p for a, b in r.repeats or [] for p in range(a, b + 1)} for r in df.collect()}


def test_deleted_pieces_equal_looking_up_every_run(spark):
    draw = random.Random(6)
    passages = [words(900 + i, draw.randint(10, 70)) for i in range(12)]
    texts = [" ".join(words(k, 9) + p + words(50 + k, 9)) for k, p in enumerate(passages)]
    for k in range(50):
        text = []
        for _ in range(draw.randint(0, 5)):
            text += words(draw.randrange(10**9), draw.randint(1, 40))
            copy = list(draw.choice(passages))
            if draw.random() < 0.3:
                copy[draw.randrange(len(copy))] = "changed" + str(k)
            text += copy[draw.randint(0, 5):]
        texts.append(draw.choice([" ", "\n", " \t "]).join(text))
    want = plain_repeats(texts)
    assert deleted(without_repeats(documents(spark, texts))) == dict(enumerate(want)) and sum(map(bool, want)) > 30
    # Without the originals, the first copy may lack a few pieces that others share.
    want = plain_repeats(texts[12:])
    got = deleted(without_repeats(documents(spark, texts[12:])))
    assert all(got[i] <= pieces for i, pieces in enumerate(want))
    assert sum(map(len, got.values())) > 0.95 * sum(map(len, want))


def test_deleted_pieces_of_the_documents_table(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    rows = sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())
    want = dict(zip([i for i, _ in rows], plain_repeats([t for _, t in rows])))
    assert deleted(without_repeats(docs)) == want
