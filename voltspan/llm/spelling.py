"""Spelling variants: words that differ from a far more frequent one by a single letter.

Every word's possible edits are generated and looked up in Bloom filters of the
vocabulary, one per word length. The filters go to all tasks, so of the many edits only
those that are probably words are shuffled, to a join with the vocabulary that removes
the false ones.
"""

from __future__ import annotations

import collections
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import texts
from voltspan.session import materialize

WORD = "[a-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
MORE_FREQUENT = 10  # how many times as often as its variants a form occurs

FILTER_BYTES = 1 << 26  # of all filters together; a larger vocabulary only lets more edits through to the join
BITS_PER_WORD = 32
BITS_SET = 5
PAGE_BLOCKS = 1 << 13  # blocks of 64 bits that one task fills
SHARDS = 64  # longer words share the last filter
ROWS_AT_ONCE = 2000


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``form`` and ``n`` of every word that is long and frequent enough.

    Words are longest runs of Latin letters with or without accents; only A-Z are
    lower-cased. Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(f"{WORD}{{{min_letters},}}")
        for batch in batches:
            counts = collections.Counter()
            for text in batch.column("text"):
                counts.update(pattern.findall(text.as_py().encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["form", "n"])

    return texts(docs).select("text").mapInArrow(count, "form string, n long").groupBy("form").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for every number."""
    values = (values + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _letter_keys(place: int | np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A number for each letter at a place; those of a word's letters, combined by exclusive or, are the word's key."""
    return _mixed(np.uint64(place) * np.uint64(1 << 32) + letters)


def _matrix(words: list[str]) -> np.ndarray:
    """The code points of equally long words, a word in each row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1).astype("u8")


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words in groups of equal length, with their places in the list."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for at in range(0, len(places), ROWS_AT_ONCE):
            some = places[at : at + ROWS_AT_ONCE]
            yield some, [words[i] for i in some]


def word_keys(words: list[str]) -> np.ndarray:
    """The key of every word."""
    keys = np.zeros(len(words), dtype="u8")
    for places, group in _by_length(words):
        letters = _matrix(group)
        for i in range(letters.shape[1]):
            keys[places] ^= _letter_keys(i, letters[:, i])
    return keys


def _bits(keys: np.ndarray) -> np.ndarray:
    """The bits that each key sets within its block."""
    found = np.zeros(keys.shape, dtype="u8")
    for i in range(BITS_SET):
        found |= np.uint64(1) << ((keys >> np.uint64(6 * i)) & np.uint64(63))
    return found


def _blocks(keys: np.ndarray, count: int) -> np.ndarray:
    """Each key's block, from the half of it that doesn't choose the bits."""
    return ((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype("i8")


def vocabulary_filters(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """Bloom filters of the words of each length, as arrays of 64-bit blocks; together no larger than ``filter_bytes``.

    Tasks fill pages of them, so the words themselves stay where they are.
    """
    shard = F.least(F.length("form"), F.lit(SHARDS)).alias("shard")
    sizes = {r["shard"]: r["count"] for r in vocabulary.groupBy(shard).count().collect()}
    bits = min(BITS_PER_WORD, 8 * filter_bytes / max(1, sum(sizes.values())))
    blocks = {s: max(1, int(n * bits / 64)) for s, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("form").to_pylist()
            keys = word_keys(words)
            shards = np.minimum([len(w) for w in words], SHARDS).astype("i4")
            at = _blocks(keys, np.array([blocks[s] for s in shards.tolist()], dtype="u8"))
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array((at // PAGE_BLOCKS).astype("i4")), pa.array((at % PAGE_BLOCKS).astype("i4")), pa.array(_bits(keys).view("i8"))], ["shard", "page", "block", "bits"])

    def fill(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        page = np.zeros(PAGE_BLOCKS, dtype="i8")
        np.bitwise_or.at(page, rows["block"].to_numpy(), rows["bits"].to_numpy())
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "page": pa.array([key[1].as_py()], pa.int32()), "blocks": pa.array([page.tobytes()], pa.binary())})

    placed = vocabulary.select("form").mapInArrow(place, "shard int, page int, block int, bits long")
    # Equal blocks are combined first, so a page has at most as many rows as blocks, however many words there are.
    combined = placed.groupBy("shard", "page", "block").agg(F.bit_or("bits").alias("bits"))
    pages = combined.groupBy("shard", "page").applyInArrow(fill, "shard int, page int, blocks binary")
    filters = {s: np.zeros(-(-n // PAGE_BLOCKS) * PAGE_BLOCKS, dtype="u8") for s, n in blocks.items()}
    for row in pages.toLocalIterator():
        start = row["page"] * PAGE_BLOCKS
        filters[row["shard"]][start : start + PAGE_BLOCKS] = np.frombuffer(row["blocks"], dtype="u8")
    return {s: found[: blocks[s]] for s, found in filters.items()}


def _probable(keys: np.ndarray, blocks: np.ndarray | None) -> np.ndarray:
    """Which keys a filter lets through."""
    if blocks is None:
        return np.zeros(keys.shape, dtype=bool)
    bits = _bits(keys)
    return blocks[_blocks(keys, len(blocks))] & bits == bits


def probable_edits(words: list[str], alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """(place of the word, edit) of the edits that are probably words.

    Edits delete or replace one letter. A word that has one letter more finds this one by
    deleting it, so none need be inserted.
    """
    for places, group in _by_length(words):
        letters = _matrix(group)
        length = letters.shape[1]
        same, shorter = filters.get(min(length, SHARDS)), filters.get(min(length - 1, SHARDS))
        whole = np.zeros(len(group), dtype="u8")
        rest = np.zeros(len(group), dtype="u8")  # the key of the letters from a place on, each one place earlier
        for i in range(length):
            whole ^= _letter_keys(i, letters[:, i])
            rest ^= _letter_keys(i - 1, letters[:, i]) if i else np.uint64(0)
        begun = np.zeros(len(group), dtype="u8")
        for i in range(length):
            own = _letter_keys(i, letters[:, i])
            replaced = (whole ^ own)[:, None] ^ _letter_keys(i, alphabet)[None, :]
            rows, chosen = np.nonzero(_probable(replaced, same) & (letters[:, i][:, None] != alphabet[None, :]))
            for row, letter in zip(rows.tolist(), alphabet[chosen].tolist()):
                yield int(places[row]), group[row][:i] + chr(letter) + group[row][i + 1 :]
            if i:
                rest ^= _letter_keys(i - 1, letters[:, i])
            # Of equal letters side by side, only the last is deleted.
            last = letters[:, i] != letters[:, i + 1] if i + 1 < length else True
            for row in np.flatnonzero(_probable(begun ^ rest, shorter) & last).tolist():
                yield int(places[row]), group[row][:i] + group[row][i + 1 :]
            begun ^= own


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``form``, ``near`` and ``near_n`` for all pairs of words of ``vocabulary`` that are one letter apart, both ways round.

    ``vocabulary`` has each word once, with its count ``n``, and is read several times.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.split("form", "")).alias("letter")).filter("letter <> ''").distinct()
    # At most as many as the pattern of words allows.
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.collect()), dtype="u8")
    filters = spark.sparkContext.broadcast(vocabulary_filters(vocabulary, filter_bytes))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("form").to_pylist()
            found = list(probable_edits(words, alphabet, filters.value))
            at = pa.array([f[0] for f in found], pa.int64())
            columns = [batch.column("form").take(at), batch.column("n").take(at), pa.array([f[1] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["form", "n", "near"])

    # Work goes by words, not by bytes, so they are dealt evenly.
    dealt = vocabulary.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "form")
    edits = dealt.mapInArrow(edit, "form string, n long, near string")
    known = edits.join(vocabulary.select(F.col("form").alias("near"), F.col("n").alias("near_n")), "near")
    ways = [F.struct("form", "near", "near_n"), F.struct(F.col("near").alias("form"), F.col("form").alias("near"), F.col("n").alias("near_n"))]
    # Two equally long words find each other; a longer one also stands for the shorter.
    both = F.when(F.length("form") > F.length("near"), F.array(*ways)).otherwise(F.array(ways[0]))
    return known.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of each chain of forms, by doubling the steps taken until no chain goes on.

    A form is ten times as frequent as its variant, so chains are short.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        steps = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return steps


def group_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the texts, counted over all of them.

    ``form`` is the most frequent word one letter away, if it occurs ten times as often; of
    equally frequent ones the first in code-point order. ``root`` follows forms to the last
    and is the word itself where there is none. ``n_near`` counts the words one letter away.
    """
    vocabulary = materialize(count_words(docs, min_letters, min_count), "vocabulary")
    pairs = near_words(vocabulary)
    best = pairs.groupBy("form").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = vocabulary.join(best, "form", "left").select(F.col("form").alias("word"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    is_form = F.col("near_n") >= MORE_FREQUENT * F.col("n")
    words = materialize(joined.select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    rooted = words.join(_roots(words.filter("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
