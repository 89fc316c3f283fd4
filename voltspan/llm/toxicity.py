"""Toxic passages, found by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words that toxic documents use
far more than clean ones do label the tokens; the field is trained on passages of such
tokens. Its forward-backward marginals give every token of every document a
probability; the spans above one half are the offending ones, and the most certain
token makes the document's score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import texts
from voltspan.session import materialize

CHAIN_WORDS = 64  # words tagged together
BEGINNINGS = (4, 5)  # letters; forms of a word share them
LABELLED_DOCS = 8_000  # of each label, at most; the classifier is fitted on these
CHAINS = 4_000  # with and without toxic tokens each, at most
MIN_EXCESS = 15.0  # times as frequent among toxic documents, after two standard errors
EPOCHS = 80
CACHED_WORDS = 100_000
RARE_WORD = 8  # letters; such words tell documents apart
FLAG_AT = 0.3
TAGGED_AT_ONCE = 256  # texts; bounds what their marginals need
WORD = re.compile(r"\S+")
EDGES = ".,;:!?\"'()[]{}<>*_-|"


def word_key(word: str) -> str:
    """The word without punctuation around it, in lower case."""
    return word.strip(EDGES).lower()


def features(key: str) -> list[str]:
    """What tells a word apart: itself and its beginnings."""
    return [key, *[key[:n] + "*" for n in BEGINNINGS if len(key) >= n]]


@dataclass
class ChainField:
    """Two states, clean and toxic. ``weights`` and ``bias`` favour toxic; ``step[i, j]`` is the score of state j after i."""

    weights: dict[str, float]
    bias: float
    step: np.ndarray

    def marginals(self, score: np.ndarray, real: np.ndarray, pairs: bool = False):
        """P(toxic) of each token, from scores (chains x words) and a mask of real tokens, which come first.

        With ``pairs``, also the expected number of each step between states.
        """
        n, length = score.shape
        step, odds = np.exp(self.step), np.exp(np.clip(score, -30, 30))
        ahead, back = np.zeros((length, n, 2)), np.ones((length, n, 2))
        for t in range(length):
            before = ahead[t - 1] @ step if t else np.ones((n, 2))
            now = np.stack([before[:, 0], before[:, 1] * odds[:, t]], axis=1)
            ahead[t] = now / now.sum(axis=1, keepdims=True)
        counts = np.zeros((2, 2))
        for t in range(length - 2, -1, -1):
            after = back[t + 1] * np.stack([np.ones(n), odds[:, t + 1]], axis=1)
            if pairs:
                both = ahead[t][:, :, None] * step * after[:, None, :]
                counts += (both / both.sum(axis=(1, 2), keepdims=True))[real[:, t + 1]].sum(axis=0)
            now = after @ step.T
            back[t] = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
        both = ahead * back
        toxic = (both[:, :, 1] / both.sum(axis=2)).T
        return (toxic, counts) if pairs else toxic


def fit_field(chains: list[tuple[list[str], list[bool]]], epochs: int = EPOCHS, rate: float = 0.2, penalty: float = 1e-3) -> ChainField:
    """Maximise the penalised likelihood of chains of words and their tags by gradient steps (Adam)."""
    model = ChainField({}, -30.0, np.zeros((2, 2)))
    if not chains:
        return model
    number: dict[str, int] = {}
    shape = (len(chains), CHAIN_WORDS)
    own = np.full((*shape, 1 + len(BEGINNINGS)), -1)
    toxic, real = np.zeros(shape, dtype=bool), np.zeros(shape, dtype=bool)
    for i, (words, tags) in enumerate(chains):
        toxic[i, : len(tags)], real[i, : len(tags)] = tags, True
        for t, word in enumerate(words):
            for j, name in enumerate(features(word)):
                own[i, t, j] = number.setdefault(name, len(number))
    n, size, pair = real.sum(), len(number), real[:, 1:]
    seen = np.array([[(pair & (toxic[:, :-1] == i) & (toxic[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], dtype=float)
    params = np.concatenate([np.zeros(size + 1), [-3.0], np.zeros(4)])  # one weight more, for features a word lacks
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for epoch in range(1, epochs + 1):
        model = ChainField({}, float(params[size + 1]), params[size + 2 :].reshape(2, 2))
        p, counts = model.marginals(np.append(params[:size], 0.0)[own].sum(axis=2) + model.bias, real, pairs=True)
        wrong = np.where(real, p - toxic, 0.0)
        by_feature = np.bincount(np.where(own < 0, size, own).ravel(), np.repeat(wrong.ravel(), own.shape[2]), size + 1)
        grad = np.concatenate([by_feature, [wrong.sum()], (counts - seen).ravel()]) / n + penalty * params / n
        grad[size] = 0.0
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        params = params - rate * (mean / (1 - 0.9**epoch)) / (np.sqrt(spread / (1 - 0.99**epoch)) + 1e-9)
    weights = {name: float(params[i]) for name, i in number.items()}
    return ChainField(weights, float(params[size + 1]), params[size + 2 :].reshape(2, 2))


def chains_of(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each token of consecutive texts lies when every text fills chains of its own; the number of chains."""
    chains = -(-lengths // CHAIN_WORDS)
    first = np.cumsum(chains) - chains
    place = np.arange(lengths.sum()) + np.repeat(first * CHAIN_WORDS - (np.cumsum(lengths) - lengths), lengths)
    return place, int(chains.sum())


def _sampled_labels(labels: DataFrame, learn_from: Column, per_label: int) -> DataFrame:
    """At most ``per_label`` labelled rows of each label, the same ones every time."""
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    rows = rows.filter(learn_from & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    return rows.filter("toxic = 1").orderBy(*order).limit(per_label).unionByName(rows.filter("toxic = 0").orderBy(*order).limit(per_label))


def toxic_words(sample: DataFrame) -> list[str]:
    """Words and beginnings far more frequent in toxic than in clean documents of the labelled sample (bounded, as the sample is).

    Documents that look alike, by a small sketch of their longer words, count once per
    word: else what near copies of one toxic document share would pass for toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, flags, looks = [], [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                own = set(map(word_key, text.split())) - {""}
                telling = [w for w in own if len(w) >= RARE_WORD] or own
                look = sorted(zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in telling)[:3]
                own = {name for w in own for name in features(w)}
                words += own
                flags += [toxic] * len(own)
                looks += [zlib.crc32(repr(look).encode())] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(flags, pa.int32()), pa.array(looks, pa.int64())], ["word", "toxic", "look"])

    docs = sample.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in docs}
    if len(n) < 2:
        return []
    each = sample.mapInArrow(count, "word string, toxic int, look long").distinct()
    toxic = F.sum("toxic")
    counts = each.groupBy("word").agg(toxic.alias("t"), (F.count(F.lit(1)) - toxic).alias("c"))
    excess = ((F.col("t") - 2 * F.sqrt("t")) / n[1]) / ((F.col("c") + 1) / n[0])
    return [r["word"] for r in counts.filter(excess >= MIN_EXCESS).select("word").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, per_label: int = LABELLED_DOCS) -> ChainField:
    """The field for labelled documents.

    It is fitted on at most ``per_label`` toxic and as many clean documents among the rows of
    ``labels`` that ``learn_from`` admits, and on at most CHAINS passages with and without
    toxic tokens from them. Without both kinds of label nothing is ever tagged.
    """
    chosen = _sampled_labels(labels, F.lit(True) if learn_from is None else learn_from, per_label)
    # At most 2 * per_label rows of two numbers.
    sample = materialize(texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates(["text"]), "labelled")
    known = frozenset(toxic_words(sample))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = [word_key(w) for w in text.split()]
                for at in range(0, len(words), CHAIN_WORDS):
                    part = words[at : at + CHAIN_WORDS]
                    tags = [bool(toxic) and not known.isdisjoint(features(w)) for w in part]
                    rows.append((part, tags, any(tags), zlib.crc32(" ".join(part).encode())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["words", "tags", "tagged", "draw"])

    kinds = [pa.list_(pa.string()), pa.list_(pa.bool_()), pa.bool_(), pa.int64()]
    found = sample.mapInArrow(passages, "words array<string>, tags array<boolean>, tagged boolean, draw long")
    rows = [r for tagged in (True, False) for r in found.filter(F.col("tagged") == tagged).orderBy("draw").limit(CHAINS).collect()]
    return fit_field([(r["words"], r["tags"]) for r in rows] if known else [])


class WordScores(dict):
    """Score of each word under a field, looked up once per word."""

    def __init__(self, model: ChainField):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        score = self[word] = self.model.bias + sum(self.model.weights.get(name, 0.0) for name in features(word_key(word)))
        return score


def tag(words: list[list[str]], scores: WordScores) -> list[np.ndarray]:
    """P(toxic) of every word of some texts."""
    lengths = np.array([len(w) for w in words], dtype="i8")
    place, chains = chains_of(lengths)
    score, real = np.zeros(chains * CHAIN_WORDS), np.zeros(chains * CHAIN_WORDS, dtype=bool)
    score[place] = np.fromiter((scores[w] for text in words for w in text), dtype="f8", count=int(lengths.sum()))
    real[place] = True
    p = scores.model.marginals(score.reshape(-1, CHAIN_WORDS), real.reshape(-1, CHAIN_WORDS)) if chains else np.zeros((0, CHAIN_WORDS))
    return np.split(p.ravel()[place], np.cumsum(lengths)[:-1]) if len(words) else []


def score_toxicity(docs: DataFrame, model: ChainField) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (``start``, ``stop`` in characters) of every document.

    The score is the highest marginal of a word in the whole text, so length alone doesn't
    raise it; spans are runs of words above one half. An empty or null text scores 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model)
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for whole in batches:
            for at in range(0, whole.num_rows, TAGGED_AT_ONCE):
                batch = whole.slice(at, TAGGED_AT_ONCE)
                given = batch.column("text").to_pylist()
                best, spans = [], []
                for text, p in zip(given, tag([t.split() for t in given], scores)):
                    best.append(float(p.max()) if len(p) else 0.0)
                    found = []
                    if best[-1] > 0.5:
                        for i, m in enumerate(WORD.finditer(text)):
                            if p[i] > 0.5:
                                if found and found[-1][2] == i - 1:
                                    found[-1][1:] = [m.end(), i]
                                else:
                                    found.append([m.start(), m.end(), i])
                    spans.append([{"start": a, "stop": b} for a, b, _ in found])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.float64()), pa.array(spans, span)], ["doc_id", "score", "spans"])

    return texts(docs).mapInArrow(run, "doc_id long, score double, spans array<struct<start: int, stop: int>>")


def drop_toxic(docs: DataFrame, model: ChainField, flag_at: float = FLAG_AT) -> DataFrame:
    """The documents whose score is below ``flag_at``, as they are."""

    def keep(text: pd.Series) -> pd.Series:
        scores, kept = WordScores(model), []
        for at in range(0, len(text), TAGGED_AT_ONCE):
            p = tag([(t or "").split() for t in text.iloc[at : at + TAGGED_AT_ONCE]], scores)
            kept += [not len(x) or x.max() < flag_at for x in p]
        return pd.Series(kept, dtype="bool")

    return docs.filter(F.pandas_udf(keep, "boolean")(F.col("text").cast("string")))
