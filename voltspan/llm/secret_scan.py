"""Secrets in texts: known forms by pattern, unknown ones by how random they look.

Every token is read in the smallest encoding that fits it, and weighed: how many times
likelier are its characters as random ones of that encoding than as ordinary text? Ordinary
text is what follows what in all the documents, with a share of arbitrary characters for
names, codes and numbers. It exceeds a ratio of r with a probability of 1 / r at most,
whatever the length and encoding; that is the token's p-value, and the false-discovery rate
over all tokens is held by the Benjamini-Hochberg rule. Three tests of randomness then keep
out what is merely unusual: chi-squared uniformity over the alphabet, the number of runs
above and below its middle, and the correlation of neighbouring characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import texts
from voltspan.session import materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")
LEAST = {"assign": 6, "access": 20, "hex": 24}

#: Encodings from the smallest alphabet to the largest; a token is in the first that holds it.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
ENCODINGS = list(ALPHABETS)
FALSE_SHARE = 0.01
ARBITRARY = 0.1  # share of the characters of ordinary text that follow no habit
HABIT_FROM = 1000  # times that a character must occur before what follows it outweighs what is frequent anywhere
NOT_RANDOM = 1e-4  # p-value of the worst test of randomness below which a token is not random
MOST_BITS = 1000  # ratios beyond 2 to this power count as this
CHUNK_CHARS = 1 << 20

IN_TOKEN = np.array([bool(re.match(r"[A-Za-z0-9+/_=-]", chr(c))) for c in range(128)])
#: For each character, a bit for every alphabet that holds it; padding is in all.
HELD_BY = np.array([sum((chr(c) in a or chr(c) == "=") << i for i, a in enumerate(ALPHABETS.values())) for c in range(128)], dtype="u1")
SMALLEST = np.array([(h & -h).bit_length() - 1 if h else len(ALPHABETS) - 1 for h in range(1 << len(ALPHABETS))])


def known_secrets(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the assignments, access keys and hex strings in a text, in order."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    # Access keys and hex strings of the least length lie within long tokens.
    for token in LONG.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, *token.span()) if m.end() - m.start() >= LEAST[kind]]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _codes(encoding: int) -> np.ndarray:
    """Place of each byte in the alphabet; others are spread by their code, so that ordinary text can be read in any."""
    alphabet = list(ALPHABETS.values())[encoding]
    table = np.arange(256) % len(alphabet)
    table[np.frombuffer(alphabet.encode(), "u1")] = np.arange(len(alphabet))
    return table


CODES = [_codes(e) for e in range(len(ENCODINGS))]


def randomness(tokens: list[str], encodings: list[int]) -> np.ndarray:
    """The worst p-value of three tests for each token, under the hypothesis that its characters are random."""
    if not tokens:
        return np.zeros(0)
    lengths = np.array([len(t) for t in tokens])
    which, n = np.repeat(np.arange(len(tokens)), lengths), lengths.astype(float)
    raw = np.frombuffer("".join(tokens).encode("latin-1", "replace"), dtype="u1")
    codes = np.stack(CODES)[np.repeat(encodings, lengths), raw]
    size = np.array([len(a) for a in ALPHABETS.values()], dtype=float)[encodings]
    total = lambda weights: np.bincount(which, weights, len(tokens))
    # Uniformity: the statistic against its exact mean and variance, which hold for short tokens too.
    counts = np.bincount(which * 128 + codes, minlength=len(tokens) * 128).reshape(-1, 128)
    chi = (counts.astype(float) ** 2).sum(axis=1) * size / n - n
    uniform = (chi - (size - 1)) / np.sqrt(2 * (size - 1) * (n - 1) / n)
    # Runs above and below the middle of the alphabet.
    inner = np.flatnonzero(which[1:] == which[:-1])
    high = codes >= (size / 2)[which]
    above = total(high)
    below = n - above
    runs = 1 + np.bincount(which[inner], high[inner] != high[inner + 1], len(tokens))
    mean = 1 + 2 * above * below / n
    spread = np.sqrt(np.maximum((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    # Correlation of neighbours.
    centred = codes - (total(codes) / n)[which]
    variance = total(centred**2)
    serial = np.bincount(which[inner], centred[inner] * centred[inner + 1], len(tokens)) / np.maximum(variance, 1e-9) * np.sqrt(n)
    tail = np.vectorize(lambda z: math.erfc(abs(z) / math.sqrt(2)), otypes=[float])
    one_sided = np.vectorize(lambda z: 0.5 * math.erfc(z / math.sqrt(2)), otypes=[float])
    worst = np.minimum(np.minimum(one_sided(uniform), tail((runs - mean) / spread)), tail(serial))
    return np.where((above == 0) | (below == 0) | (variance == 0), 0.0, worst)


def _chunks(given: list[str]) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Texts some at a time, with the number of the first and their characters, each text between line feeds; 127 is any beyond ASCII."""
    first = 0
    while first < len(given):
        last, size = first, 0
        while last < len(given) and (last == first or size + len(given[last]) <= CHUNK_CHARS):
            size += len(given[last])
            last += 1
        some = given[first:last]
        joined = "\n" + "\n".join(some) + "\n"
        yield first, some, np.minimum(np.frombuffer(joined.encode("latin-1", "replace"), "u1"), 127)
        first = last


def random_gains(docs: DataFrame) -> np.ndarray:
    """For each encoding and pair of characters: log2 of how much likelier the second is as a random character than in ordinary text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 14, "i8")
        for batch in batches:
            for _, _, raw in _chunks(batch.column("text").to_pylist()):
                total += np.bincount(raw[:-1].astype("i8") << 7 | raw[1:], minlength=1 << 14)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    counted = texts(docs).select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(1 << 14)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    pairs = pairs.reshape(128, 128)
    anywhere = (pairs.sum(axis=0) + 1) / (pairs.sum() + 128)
    habit = (pairs + HABIT_FROM * anywhere) / (pairs.sum(axis=1, keepdims=True) + HABIT_FROM)
    sizes = np.array([len(a) for a in ALPHABETS.values()])[:, None]
    return -np.log2((1 - ARBITRARY) * habit.reshape(1, -1) * sizes + ARBITRARY)


def weigh_tokens(raw: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, encoding and log2 likelihood ratio (random to ordinary) of every token among characters from ``_chunks``."""
    inside = IN_TOKEN[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if not len(edges):
        return edges, edges, edges, np.zeros(0)
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    encodings = SMALLEST[np.bitwise_and.reduceat(HELD_BY[raw], edges)[::2]]
    at = np.flatnonzero(inside)
    each = gains[np.repeat(encodings, lengths), raw[at - 1].astype("i4") << 7 | raw[at]]
    # Random tokens may come in any encoding, so each has its share of the likelihood.
    return starts, ends, encodings, np.add.reduceat(each, np.cumsum(lengths) - lengths) - math.log2(len(ALPHABETS))


def scan(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id``, ``known`` spans, the number of tokens ``tested`` and the random-looking ``tokens`` of each document.

    A token has ``start``, ``end`` and ``bits``, the whole part of its log2 likelihood ratio. Ratios
    under 1 / ``false_share`` are left out: they could not pass if all tokens were as good.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    token = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "bits")]))
    gains = random_gains(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("text").to_pylist()
            known = [[{"start": a, "kind": k, "end": b} for a, k, b in known_secrets(text)] for text in given]
            tested, tokens = np.zeros(len(given), "i8"), [[] for _ in given]
            for first, some, raw in _chunks(given):
                starts, ends, encodings, bits = weigh_tokens(raw, gains)
                begins = np.cumsum([1, *[len(t) + 1 for t in some]])
                owner = np.searchsorted(begins, starts, "right") - 1
                tested[first : first + len(some)] = np.bincount(owner, minlength=len(some))
                good = np.flatnonzero(bits >= -math.log2(false_share))
                places = list(zip(owner[good].tolist(), (starts - begins[owner])[good].tolist(), (ends - begins[owner])[good].tolist()))
                strings = [some[n][a:b].rstrip("=") or some[n][a:b] for n, a, b in places]
                random = randomness(strings, encodings[good].tolist()) >= NOT_RANDOM
                for (n, a, b), ratio, passes in zip(places, np.minimum(bits[good], MOST_BITS).astype(int).tolist(), random):
                    if passes:
                        tokens[first + n].append({"start": a, "end": b, "bits": ratio})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, span), pa.array(tested), pa.array(tokens, token)], ["doc_id", "known", "tested", "tokens"])

    schema = "doc_id long, known array<struct<start: int, kind: string, end: int>>, tested long, tokens array<struct<start: int, end: int, bits: int>>"
    return texts(docs).mapInArrow(run, schema)


def passing_bits(scanned: DataFrame, false_share: float = FALSE_SHARE) -> int | None:
    """The least ``bits`` that a token needs to be reported (Benjamini-Hochberg over all tokens tested); None if none passes."""
    tested = scanned.agg(F.sum("tested")).first()[0] or 0
    counts = scanned.select(F.explode("tokens.bits").alias("bits")).groupBy("bits").count().collect()
    found, least = 0, None
    for bits, n in sorted(map(tuple, counts), reverse=True):
        found += n
        if tested * 2.0**-bits <= false_share * found:
            least = bits
    return least


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id``, ``known`` (as by pattern) and ``spans`` (with the random tokens) of each document.

    Spans are ``start``, ``kind``, ``end`` in characters, by start and then in the order of KINDS. A
    random token is left out where a known secret overlaps it. Null texts are empty and have none.
    """
    scanned = materialize(scan(docs, false_share), "secrets")
    least = passing_bits(scanned, false_share)
    if least is None:
        return scanned.select("doc_id", "known", F.col("known").alias("spans"))
    good = F.filter("tokens", lambda t: (t["bits"] >= least) & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    random = F.transform(good, lambda t: F.struct(t["start"].alias("start"), F.lit("random").alias("kind"), t["end"].alias("end")))
    # A random token never starts where a known secret does, so the start alone orders them.
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(F.array_position(F.array(*map(F.lit, KINDS)), a["kind"]).cast("int") - F.array_position(F.array(*map(F.lit, KINDS)), b["kind"]).cast("int"))
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", random), order).alias("spans"))
