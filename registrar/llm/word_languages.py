"""Tell the language of every word with a linear-chain conditional random
field, and that of a text from its words.

A word's features are its character n-grams, its first and last letters and
the whole word (the lexicon), all hashed into one table of weights.  Learned
transitions tie neighbouring words together, and the forward-backward
recursion gives the probability of each language at each word, also where a
text switches between languages.  The language of a text is the one with the
most expected words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from registrar.llm.common import BYTE_HASH, chunks, find_words, read_table, word_hashes

#: The classifier is fitted on about so many labelled texts of each language.
TEXTS = 200
TABLE_BITS = 17
GRAMS = 4
#: In training, texts are spliced so that the language may change after so
#: many words; that is where transitions are learned from.
SPLICE = 40
STEPS, RATE = 30, 0.5
#: Words of a chain; longer texts are several chains.
CHAIN = 256
UNKNOWN = "und"
_POWER, _ODD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each feature for each language; the last row is zero
    transitions: np.ndarray


def features(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, by n-gram and byte, and where words begin."""
    size = lengths + 2  # with a blank on both sides, which marks affixes
    begin = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(begin, size)
    text = data[np.repeat(starts - 1, size) + place]
    text[begin], text[begin + size - 1] = 32, 32
    value, hashed = np.zeros(len(text), np.uint64), BYTE_HASH[text]
    found = np.full((GRAMS, len(text)), 1 << TABLE_BITS, np.int32)
    for n in range(GRAMS):
        at = np.flatnonzero(place >= n)
        value[at] = value[at] * _POWER + hashed[at - n]
        found[n, at] = (value[at] * _ODD + np.uint64(n)) * _ODD >> np.uint64(64 - TABLE_BITS)
    found[0, begin] = hashes >> np.uint64(64 - TABLE_BITS)  # the lexicon; a blank alone tells nothing
    return found, begin


def emissions(weights: np.ndarray, found: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Mean weight of each word's features for each language."""
    total = np.add.reduceat(sum(weights[f] for f in found), begin)
    return total / np.diff(np.append(begin, found.shape[1]))[:, None]


def forward_backward(emission: np.ndarray, there: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and expected transitions.

    ``emission`` is (words, chains, languages); ``there`` marks the words
    that a chain has, from its first on.
    """
    step = np.exp(transitions)
    near = np.exp(emission - emission.max(2, keepdims=True)) * there[:, :, None] + ~there[:, :, None]
    alpha, beta = near.copy(), np.ones_like(near)
    alpha[0] /= alpha[0].sum(1, keepdims=True)
    for t in range(1, len(near)):
        alpha[t] *= alpha[t - 1] @ step
        alpha[t] /= alpha[t].sum(1, keepdims=True)
    moves = np.zeros_like(transitions)
    for t in range(len(near) - 1, 0, -1):
        ahead = near[t] * beta[t]
        both = there[t][:, None]
        back = np.where(both, ahead @ step.T, 1)
        pair = alpha[t - 1] / np.maximum((alpha[t - 1] * back).sum(1, keepdims=True), 1e-300) * both
        moves += step * (pair.T @ ahead)
        beta[t - 1] = back / back.sum(1, keepdims=True)
    chance = alpha * beta
    return chance / chance.sum(2, keepdims=True) * there[:, :, None], moves


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of so many words into chains: each word's chain and place."""
    cuts = -(-lengths // CHAIN)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(np.cumsum(cuts) - cuts, lengths) + place // CHAIN, place % CHAIN


def fit(texts: list[str], labels: list[str]) -> Model:
    """Fit the field to labelled texts by Adam on all of them at once."""
    languages = sorted(set(labels))
    words = find_words(texts)
    hashes = word_hashes(words)
    if not len(hashes):
        return Model([], np.zeros((0, 0)), np.zeros((0, 0)))
    distinct, at, word = np.unique(hashes, return_index=True, return_inverse=True)
    found, begin = features(words.data, words.starts[at], words.lengths[at], distinct)
    label = np.repeat([languages.index(x) for x in labels], np.diff(words.first))
    # Splice the texts: runs of words in a seeded order.
    run = np.arange(len(word)) // SPLICE
    order = np.argsort(np.random.default_rng(1).random(run[-1] + 1)[run], kind="stable")
    word, label = word[order], label[order]
    chain, place = _chains(np.array([len(word)]))
    shape = (CHAIN, chain[-1] + 1)
    there = np.zeros(shape, bool)
    there[place, chain] = True
    n, size = len(languages), np.diff(np.append(begin, found.shape[1]))
    follow = chain[1:] == chain[:-1]
    seen = np.bincount((label[:-1] * n + label[1:])[follow], minlength=n * n).reshape(n, n)
    weights, transitions = np.zeros(((1 << TABLE_BITS) + 1, n)), np.zeros((n, n))
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(transitions)]
    truth = np.eye(n)[label]
    for turn in range(1, STEPS + 1):
        emission = np.zeros((*shape, n))
        emission[place, chain] = emissions(weights, found, begin)[word]
        chance, moves = forward_backward(emission, there, transitions)
        error = truth - chance[place, chain]
        by_word = np.stack([np.bincount(word, e, len(distinct)) for e in error.T], 1) / size[:, None]
        by_byte = np.repeat(by_word, size, axis=0)
        slope = np.stack([sum(np.bincount(f, e, len(weights)) for f in found) for e in by_byte.T], 1)
        slope = slope / len(word) - 1e-9 * weights
        slope[-1] = 0
        for value, by, k in ((weights, slope, 0), (transitions, (seen - moves) / len(word), 2)):
            moments[k] = 0.9 * moments[k] + 0.1 * by
            moments[k + 1] = 0.99 * moments[k + 1] + 0.01 * by**2
            rate = RATE if k == 0 else RATE / 5
            value += rate * moments[k] / (1 - 0.9**turn) / (np.sqrt(moments[k + 1] / (1 - 0.99**turn)) + 1e-9)
    return Model(languages, weights.astype(np.float32), transitions)


def text_languages(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's expected share of words in each language, and the
    probabilities of each word."""
    words = find_words(texts)
    n = np.diff(words.first)
    distinct, at, word = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    if not len(word):
        return np.zeros((len(texts), len(model.languages))), np.zeros((0, len(model.languages)))
    emission = emissions(model.weights, *features(words.data, words.starts[at], words.lengths[at], distinct))
    chain, place = _chains(n)
    there = np.zeros((min(CHAIN, int(n.max())), chain[-1] + 1), bool)
    there[place, chain] = True
    spread = np.zeros((*there.shape, len(model.languages)))
    spread[place, chain] = emission[word]
    chance = forward_backward(spread, there, model.transitions)[0][place, chain]
    text_of = np.repeat(np.arange(len(texts)), n)
    total = np.stack([np.bincount(text_of, c, len(texts)) for c in chance.T], 1)
    return total / np.maximum(n, 1)[:, None], chance


def learn(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", texts: int = TEXTS) -> Model:
    """Fit a model to about ``texts`` whole texts of each label, drawn by a
    hash of their ids.  Only these come to the driver."""
    rows = docs.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(key, F.lit(3)).alias("draw"))
    rows = rows.where("label IS NOT NULL AND text IS NOT NULL")
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return Model([], np.zeros((0, 0)), np.zeros((0, 0)))
    limit = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, float(min(1, texts / n)))])
    drawn = rows.where(F.pmod("draw", F.lit(1 << 20)) < limit[F.col("label")] * (1 << 20)).orderBy("label", "draw").collect()
    return fit([r["text"] for r in drawn], [r["label"] for r in drawn])


def identify(docs: DataFrame, model: Model, text: str = "text", carry: Column | None = None) -> DataFrame:
    """The language of each whole text as (row, lang_pred, score, sure).

    ``row`` is a struct of all columns, or ``carry``.  ``score`` is the
    expected share of words in the language, and ``sure`` the mean probability
    of each word's likeliest language.  A text that is null or has no
    letters is ``und`` with score 0, as are all if the model knows no
    language.  Ties go to the first language by name.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, letters = batch.column(1).to_pylist(), batch.column(2).to_numpy(zero_copy_only=False)
            for a, b in chunks(texts):
                share, sure = np.zeros((b - a, 1)), np.zeros(b - a)
                if model.languages:
                    share, chance = text_languages(model, texts[a:b])
                    n = np.diff(find_words(texts[a:b]).first)
                    sure = np.bincount(np.repeat(np.arange(b - a), n), chance.max(axis=1), b - a) / np.maximum(n, 1)
                best = np.argmax(share, axis=1)
                score = np.clip(np.where(letters[a:b], share[np.arange(b - a), best], 0), 0, 1)
                names = [model.languages[i] if s > 0 else UNKNOWN for i, s in zip(best.tolist(), score.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(names, pa.string()), pa.array(score), pa.array(sure)],
                    ["row", "lang_pred", "score", "sure"])

    rows = docs.select((F.struct("*") if carry is None else carry).alias("row"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("sure", DoubleType())])
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the documents table; a quarter of it is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return identify(docs, model, carry=F.struct("doc_id", held_out.alias("held_out"))).select("row.*", "lang_pred", "score")


def keep_languages(spark: SparkSession, docs: DataFrame, root: str, least: float = 0.5) -> DataFrame:
    """Pipeline stage: drop documents in no known language.

    Those are texts without letters and those whose words are hard to place in
    any language.  A text that switches between languages stays.
    """
    return identify(docs, learn(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("sure") >= least)).select("row.*")
