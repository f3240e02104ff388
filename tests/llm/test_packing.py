import numpy as np
import pytest
from tokenizers import Tokenizer

from registrar.llm.packing import best_two_fit, document_sequences, pack_documents
from registrar.llm.tokens import TokenEncoder, default_tokenizer
from tests.llm.samples import ODD, documents


def test_ids_equal_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    draw = np.random.default_rng(5)
    signs = list(" 's t\n\tre1½éx-ll\xa0\x85_mdvÄ€語")
    texts = ["".join(draw.choice(signs, 15)) for _ in range(3000)] + [t for t in ODD if t] + ["<|endoftext|> a", "don't 're"]
    for text, ids in zip(texts, TokenEncoder(default_tokenizer())(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("most", [50, 99])
def test_sequences_hold_every_piece_once(most):
    lengths = np.random.default_rng(most).integers(1, most + 1, 3000)
    sequence, offset = best_two_fit(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and len(filled) <= 1.03 * max(lengths.sum() / 100, (lengths > 50).sum())
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    same = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:] == np.where(same, ends[:-1], 0)).all()


def test_round_trip(spark):
    docs = documents(spark, ODD, ids=[None, 1, 1, *range(3, 10)])
    rows = pack_documents(spark, docs, "").collect()
    tokenizer, found = Tokenizer.from_file(default_tokenizer()), {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= 2048
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i in range(3, 10):
        parts = sorted(found[i])
        assert [s for s, _ in parts] == [0, *np.cumsum([len(p) for _, p in parts])[:-1]]
        assert sum((p for _, p in parts), []) == tokenizer.encode(ODD[i], add_special_tokens=False).ids + [0]
        assert all(len(p) == 2048 for _, p in parts[1:])
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for a, b in zip(places, places[1:]):
        assert b[1] == (a[1] + a[2] if a[0] == b[0] else 0)
    assert pack_documents(spark, docs.limit(0), "").count() == 0


def test_documents_table_is_packed_tightly(spark, data_root):
    rows = document_sequences(spark, f"{data_root}/sf0.01").collect()
    assert len({r.sequence_id for r in rows}) <= sum(r.length for r in rows) / 2048 * 1.01 + 1
