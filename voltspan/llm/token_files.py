"""Token ids in directly addressable files.

A file holds the ids of consecutive documents as directly addressable codes: each
id is cut into 8-bit chunks, lowest first. Level k holds the k-th chunk of every id
that has one, next to a bitmap that says which of them continue on level k + 1. A
rank directory counts the set bits before every 512-bit block, so the place of an
id's next chunk is one look-up and at most eight popcounts away: any token can be
read without decoding the tokens around it.

Layout: ``DACTOK01``, the length of a JSON header (8 bytes), the header, then the
arrays it lists with their type and place.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.llm.columns import texts
from voltspan.llm.storage import create_file, open_file
from voltspan.session import materialize, new_work_dir

MAGIC = b"DACTOK01"
BLOCK_BITS = 512
FILE_TOKENS = 4_000_000  # a file is closed after the document that reaches this; a task holds its ids several times while it writes
CACHED_WORDS = 200_000  # per Python worker; the cache starts anew beyond it

MANIFEST = "part int, seq int, path string, n_docs long, n_tokens long"


class WordEncoder(dict):
    """Ids of white-space separated words as packed 32-bit integers, each word encoded once.

    Only for tokenizers that drop white space, so that a text's ids are those of its
    words in turn; ``encode`` hands whole texts to the library otherwise.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("ab  cd\nef") == ids("ab") + ids("cd") + ids("ef")
        self.plain = self.by_word and ids("AB, Cd.") == ids("ab") + ids(",") + ids("cd") + ids(".")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if self.plain and word.isascii() and word != (low := word.lower()) and "<|" not in word:
            ids = self[low]
        elif self.plain and len(word) > 1 and word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.plain and word.isascii() and word.isalpha():
            ids = np.array([t.id for t in self.model.tokenize(word)], dtype="<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def code_levels(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The chunk, bitmap and rank arrays of every level."""
    arrays, rest, level = {}, ids.astype("<u4"), 0
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK_BITS // 8)))
        counts = np.bitwise_count(bits.view("<u8")).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype="<u8")
        arrays[f"chunks{level}"] = (rest & 0xFF).astype("u1")
        arrays[f"bits{level}"] = bits
        arrays[f"ranks{level}"] = np.concatenate([np.zeros(1, "<u8"), np.cumsum(counts, dtype="<u8")])
        if not more.any():
            return arrays
        rest, level = rest[more] >> 8, level + 1


def write_token_file(uri: str, doc_ids: list[int | None], docs: list[bytes]) -> int:
    """Write the packed ids of some documents; returns their number."""
    ids = np.frombuffer(b"".join(docs), dtype="<u4")
    arrays = {
        "doc_ids": np.array([d or 0 for d in doc_ids], dtype="<i8"),
        "has_id": np.array([d is not None for d in doc_ids], dtype="u1"),
        "ends": np.cumsum([len(d) // 4 for d in docs], dtype="<u8"),
        **code_levels(ids),
    }
    header, at = {}, 0
    for name, a in arrays.items():
        header[name] = [a.dtype.str, at, len(a)]
        at += a.nbytes
    head = json.dumps(header).encode()
    with create_file(uri) as out:
        out.write(MAGIC + len(head).to_bytes(8, "little") + head)
        for a in arrays.values():
            out.write(a.tobytes())
    return len(ids)


class TokenFile:
    """Reads a token file; only the parts asked for leave the storage."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        n = int.from_bytes(self.file.read(8), "little")
        self.arrays = json.loads(self.file.read(n))
        self.base = 16 + n
        self.levels = sum(name.startswith("chunks") for name in self.arrays)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def part(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        kind, at, n = self.arrays[name]
        stop = n if stop is None else min(stop, n)
        width = np.dtype(kind).itemsize
        self.file.seek(self.base + at + start * width)
        return np.frombuffer(self.file.read(max(0, stop - start) * width), dtype=kind)

    def rank(self, level: int, i: int) -> int:
        """Set bits before place ``i`` of a level: its directory entry and the rest of one block."""
        block = i // BLOCK_BITS
        bits = np.unpackbits(self.part(f"bits{level}", block * BLOCK_BITS // 8, i // 8 + 1), bitorder="little")
        return int(self.part(f"ranks{level}", block, block + 1)[0]) + int(bits[: i - block * BLOCK_BITS].sum())

    def token(self, i: int) -> int:
        """The id at place ``i`` of the file."""
        value = 0
        for level in range(self.levels):
            value |= int(self.part(f"chunks{level}", i, i + 1)[0]) << 8 * level
            if not self.part(f"bits{level}", i // 8, i // 8 + 1)[0] >> i % 8 & 1:
                break
            i = self.rank(level, i)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` (exclusive)."""
        if stop <= start:
            return np.zeros(0, "<u4")
        out = self.part("chunks0", start, stop).astype("<u4")
        places = np.arange(len(out))
        for level in range(self.levels - 1):
            bits = np.unpackbits(self.part(f"bits{level}", start // 8, -(-stop // 8)), bitorder="little")
            more = bits[start % 8 : start % 8 + stop - start].astype(bool)
            places = places[more]
            if not len(places):
                break
            start = self.rank(level, start)
            stop = start + len(places)
            out[places] |= self.part(f"chunks{level + 1}", start, stop).astype("<u4") << 8 * (level + 1)
        return out


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text, add ``end_id``, and write the ids in ascending ``doc_id`` order.

    Texts are dealt by ranges of ``doc_id``, sorted within each task and written as
    they are encoded. A task that is run again writes files with new names; the
    returned manifest (MANIFEST, and ``start``: the ids in all files before) lists the
    files that count. It has a row per file and is stored, so files are written once.

    A null text is empty and has only the end id. Documents without ``doc_id`` come
    first; those that share one keep no particular order. An empty table has no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], dtype="<u4").tobytes()
        part, seq, ids, packed, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{seq:04d}-{uuid.uuid4().hex[:8]}.dac"
            n = write_token_file(path, ids, packed)
            return pa.RecordBatch.from_pylist([{"part": part, "seq": seq, "path": path, "n_docs": len(ids), "n_tokens": n}], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packed.append(encode(text.as_py()) + end)
                ids.append(doc_id)
                size += len(packed[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    seq, ids, packed, size = seq + 1, [], [], 0
        if ids:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with TokenFile(path) as f:
                    ends = f.part("ends").astype("i8")
                    starts = np.concatenate([np.zeros(1, "i8"), ends[:-1]])
                    ids = memoryview(f.tokens(0, int(ends[-1])).tobytes())
                    crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    doc_ids = pa.array(f.part("doc_ids"), mask=f.part("has_id") == 0)
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts + start), pa.array(ends - starts), pa.array(crc, pa.int64())], names)

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_output(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write all documents as token files in the shared folder, and report each one as read back."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer, folder, end_id))
