"""Language of a text by rank-order profiles.

A language's profile lists its most frequent character sequences, most frequent first.
A text gets such a list of its own and the language whose profile puts the same
sequences in the nearest places: the sum of the differences in rank, a missing sequence
counting as the whole length of a profile, is the out-of-place distance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltspan.llm.columns import texts

RANKS = 300  # sequences in a profile
LANGUAGES = 2000  # more distinct values than this are not language codes
UNKNOWN = "und"
CODE_BITS = 21  # of a code point; three of them fit into one long
PIECE = 1 << 20  # code points counted at once
SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of one to three characters in the words of ``text``, as numbers, and how often each occurs.

    Words are runs of letters, in lower case, with a space on both sides.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[points]
    edge = np.zeros(len(points), dtype=bool)
    edge[:-1] |= letter[1:]
    edge[1:] |= letter[:-1]
    # Between two words there is a space to end one and, if only one character parts them, the same space to start the next.
    points = np.where(letter, points, SPACE)[letter | edge].astype("i8")
    found, counts = np.zeros(0, "i8"), np.zeros(0, "i8")
    for at in range(0, len(points), PIECE):
        a = points[at : at + PIECE + 2]
        own = min(PIECE, len(a))
        two = a[:-1] << CODE_BITS | a[1:]
        three = two[:-1] << CODE_BITS | a[2:]
        inner = a[:own][a[:own] != SPACE]
        pairs = two[:own][(a[:-1] != SPACE)[:own] | (a[1:] != SPACE)[:own]]
        codes, n = np.unique(np.concatenate([inner, pairs, three[:own][(a[1:-1] != SPACE)[:own]]]), return_counts=True)
        found, back = np.unique(np.concatenate([found, codes]), return_inverse=True)
        counts = np.bincount(back, weights=np.concatenate([counts, n]), minlength=len(found)).astype("i8")
    return found, counts


@dataclass(frozen=True)
class Profiles:
    """Ranks of ``sequences`` (sorted) in the profile of each of ``languages``; -1 where a profile lacks one."""

    languages: list[str]
    sequences: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """The language at the smallest out-of-place distance, and the share of the largest possible distance that is left.

        Equal distances go to the language whose code comes first. A text without letters
        is of unknown language, with score 0.
        """
        found, counts = sequence_counts(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        own = found[np.lexsort((found, -counts))[:RANKS]]
        at = np.minimum(np.searchsorted(self.sequences, own), len(self.sequences) - 1)
        ranks = np.where(self.sequences[at] == own, self.ranks[:, at], -1)
        apart = np.where(ranks < 0, RANKS, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (RANKS * len(own)))


def _joined(texts: Iterable[str]) -> Iterator[str]:
    """The texts as fewer ones of ``PIECE`` code points or little more."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= PIECE:
            yield "\n".join(group)
            group, size = [], 0
    yield "\n".join(group)


def learn_profiles(docs: DataFrame, training: Column) -> Profiles:
    """Profiles of all values of ``lang`` from every row where ``training`` holds and ``lang`` isn't null.

    Each task adds up many texts at a time, so what is shuffled is a language's distinct
    sequences, not its texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, text = batch.column("lang"), batch.column("text")
            for value in lang.unique():
                for joined in _joined(t.as_py() for t in text.filter(pc.equal(lang, value))):
                    codes, counts = sequence_counts(joined)
                    names = pa.array([value.as_py()] * len(codes), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    known = texts(docs.filter(training), F.col("lang").cast("string").alias("lang")).filter("lang IS NOT NULL")
    totals = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    ranked = totals.withColumn("rank", place - 1).filter(F.col("rank") < RANKS).select("lang", "code", "rank")
    rows = ranked.take(LANGUAGES * RANKS + 1)
    if len(rows) > LANGUAGES * RANKS:
        raise ValueError(f"over {LANGUAGES} different languages; clean the column lang first")
    languages = sorted({r["lang"] for r in rows})
    sequences = np.unique(np.array([r["code"] for r in rows], dtype="i8"))
    ranks = np.full((len(languages), len(sequences)), -1, dtype="i4")
    number = {name: i for i, name in enumerate(languages)}
    for r in rows:
        ranks[number[r["lang"]], np.searchsorted(sequences, r["code"])] = r["rank"]
    return Profiles(languages, sequences, ranks)


def identify_languages(docs: DataFrame, profiles: Profiles, *more: str) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    Null and empty texts, and those without letters, are ``und`` with score 0. ``more``
    names further columns to keep.
    """
    rows = texts(docs, *more)
    kept = [name for name in rows.columns if name != "text"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    model = rows.sparkSession.sparkContext.broadcast(profiles)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.nearest(t.as_py()) for t in batch.column("text")]
            names, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), names, scores], [*kept, "lang_pred", "score"])

    return rows.mapInArrow(compare, f"{fields}, lang_pred string, score double")
