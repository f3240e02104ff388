"""Token ids of whole texts with an existing byte-level BPE vocabulary.

Texts repeat words far more often than they bring new ones.  Many texts are
split into words at once on arrays, the ids of each known word are looked up,
and only new words go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from itertools import compress

import numpy as np

from registrar.llm.common import chunks, mixed

#: Words whose ids are kept; beyond, the table starts anew.
KEPT_WORDS = 1 << 20

#: Up to this code point characters are told apart here; texts with others
#: go through the tokenizer whole.
_KNOWN = 0x250
_BLANK, _LETTER, _NUMBER, _OTHER = range(4)


def _kinds() -> np.ndarray:
    kinds = np.full(_KNOWN, _OTHER, np.uint8)
    for code in range(_KNOWN):
        if chr(code).isalpha():
            kinds[code] = _LETTER
        elif chr(code).isnumeric():
            kinds[code] = _NUMBER
    kinds[[9, 10, 11, 12, 13, 32, 0x85, 0xA0]] = _BLANK
    return kinds


_KIND = _kinds()
_HASH = mixed(np.arange(1, _KNOWN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOREIGN = re.compile(f"[^\x00-{chr(_KNOWN - 1)}]")
_POWER = np.uint64(0x100000001B3)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_starts(code: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where byte-level BPE starts a new word in texts set end to end.

    Words are runs of letters, of digits or of other signs, each with one
    space before it; runs of blanks; and the endings 's 't 'm 'd 're 've 'll.
    """
    kind = _KIND[code]
    first = np.zeros(len(code) + 1, bool)
    first[begins] = first[-1] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last blank of a run goes its own way if a word follows in the text.
    before = np.flatnonzero((kind[:-1] == _BLANK) & (kind[1:] != _BLANK) & ~first[1:-1])
    start[before] = True
    start[before[code[before] == 32] + 1] = False
    ending = np.flatnonzero(start & (code == 39))
    sign = np.concatenate([code, np.zeros(3, code.dtype)])
    cut = np.concatenate([first, np.ones(3, bool)])
    one, two = sign[ending + 1], sign[ending + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~cut[ending + 1]
    long = np.isin(one * 1024 + two, [ord(a) * 1024 + ord(b) for a, b in ("re", "ve", "ll")])
    long &= ~cut[ending + 1] & ~cut[ending + 2]
    start[ending[short | long] + 1] = False
    after = np.concatenate([ending[short] + 2, ending[long] + 3])
    start[after[after < len(code)]] = True
    return np.flatnonzero(start)


class TokenEncoder:
    """Texts to token ids; the same ids as from encoding each text whole."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self._place: dict[int, int] = {}
        self._ids, self._begin, self._count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        count = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self._place.update(zip(hashes, range(len(self._count), len(self._count) + len(words))))
        self._begin = np.concatenate([self._begin, len(self._ids) + np.cumsum(count) - count])
        self._count = np.concatenate([self._count, count])
        self._ids = np.concatenate([self._ids, np.array(found.ids, np.uint32)])

    def _encode_known(self, texts: list[str]) -> list[np.ndarray]:
        text = "".join(texts)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        begins = np.cumsum([0] + [len(t) for t in texts])[:-1]
        starts = word_starts(code, begins)
        lengths = np.diff(np.append(starts, len(code)))
        power = np.full(int(lengths.max()), _POWER, np.uint64)
        power[0] = 1
        power = np.multiply.accumulate(power)
        place = np.arange(len(code)) - np.repeat(starts, lengths)
        hashes = mixed(np.add.reduceat(_HASH[code] * power[place], starts) + lengths.astype(np.uint64))
        distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._place) > KEPT_WORDS:
            self._clear()
        keys = distinct.tolist()
        new = [k not in self._place for k in keys]
        if any(new):
            at = at[new]
            self._learn(list(compress(keys, new)), [text[a:b] for a, b in zip(
                starts[at].tolist(), (starts[at] + lengths[at]).tolist())])
        entry = np.array([self._place[k] for k in keys], np.int64)[word]
        count = self._count[entry]
        ends = np.cumsum(count)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._begin[entry] - ends + count, count)]
        cuts = np.append(0, ends)[np.searchsorted(starts, begins)]
        return np.split(ids, cuts[1:])

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        out = [np.zeros(0, np.uint32)] * len(texts)
        for a, b in chunks(texts):
            known = [i for i in range(a, b) if texts[i] and "<|" not in texts[i] and not _FOREIGN.search(texts[i])]
            for i in set(range(a, b)).difference(known):
                if texts[i]:
                    out[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            if known:
                for i, ids in zip(known, self._encode_known([texts[i] for i in known])):
                    out[i] = ids
        return out
