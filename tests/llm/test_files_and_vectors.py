"""Archives and token files as exact round trips; suffix arrays and vector search against brute force."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from voltspan.llm import suffix_array, token_files, vector_search, warc


# Archives


def test_archives_keep_every_payload_once(spark, tmp_path):
    big, other = "<p>größe</p>" * 100, "x" * 1000
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (9, None, big), (9, None, big), (3, "u\r\nv", other), (4, "http://b", "small"), (5, "http://c", "small"), (6, "http://d", None), (None, "http://e", big)]
    pages = spark.createDataFrame([(*r, "x", "x") for r in rows], "page_id long, url string, html string, digest string, original string")
    manifest = warc.write_archives(pages, str(tmp_path))
    got = sorted(warc.read_archives(manifest).collect(), key=str)
    payload = {i: (h or "").encode() for i, _, h in rows}
    assert len(got) == len(rows)
    for r in got:
        data = payload[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        again = r["page_id"] in (1, 2, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if again else ("response", None))
    records = [x for f in manifest.collect() for x in warc.read_records(f["path"])]
    assert sorted(c.partition(b"\r\n\r\n")[2] for f, c in records if f["warc-type"] == "response") == sorted([payload[9]] * 2 + [payload[i] for i in (3, 4, 5, 6)])
    assert warc.archive_pages(pages.limit(0)).count() == 0


# Token files


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(tokenizer):
    encoder = token_files.WordEncoder(tokenizer)
    for text in ["", "  ", "Hello, WORLD.", "don't stop.", "<|endoftext|> <|ENDOFTEXT|>", "é́ á, ÉCOLE. ŒUF", "x y\tz\r\nw\x85v", "İstanbul ΑΣ 12,5.", "..., .,", "a.b. c,"]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


@pytest.mark.parametrize("size", [1, 7, 511, 512, 513, 5000])
def test_any_token_can_be_read_by_itself(tmp_path, size):
    rng = np.random.default_rng(size)
    ids = np.where(rng.random(size) < 0.5, rng.integers(0, 256, size), rng.integers(0, 1 << 26, size)).astype("<u4")
    path = str(tmp_path / "ids.dac")
    token_files.write_token_file(path, [3, None], [ids[: size // 2].tobytes(), ids[size // 2 :].tobytes()])
    with token_files.TokenFile(path) as f:
        assert f.tokens(0, size).tolist() == ids.tolist()
        for i in {0, size - 1, size // 2, size // 3}:
            assert f.token(i) == ids[i]
            assert f.tokens(i, size).tolist() == ids[i:].tolist()


def test_documents_come_back_in_order(spark, tokenizer):
    rows = [(5, "five five"), (1, None), (3, "Three."), (2, ""), (4, "word " * 5000), (4, "again")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, start int, part int")
    got = token_files.token_output(docs, tokenizer).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [1, 2, 3, 4, 4, 5]
    encode, at = token_files.encoder(tokenizer).encode, 0
    for r in got:
        options = [encode(t or "") + (1).to_bytes(4, "little") for i, t in rows if i == r["doc_id"]]
        assert r["start"] == at and (r["n_tokens"], r["ids_crc32"]) in [(len(o) // 4, zlib.crc32(o)) for o in options]
        at += r["n_tokens"]
    assert token_files.token_output(docs.limit(0), tokenizer).count() == 0


# Suffix arrays


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 60)))
        order = suffix_array.suffix_array(np.frombuffer(text, "u1"))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_array.common_prefixes(np.frombuffer(text, "u1"), order, 9)
        for a, b in zip(order, order[1:]):
            assert shared[b] == min(9, len(os.path.commonprefix([text[a:], text[b:]])))


# Vector search


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(1500, 16)).astype("f4")
    data[100:140] = data[0]  # copies, whose ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [None] * 16), (5200, [float("nan")] * 16), (5250, [1.0] * 3), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<float>, id int, part int")
    got = {}
    for r in vector_search.nearest_neighbours(vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 50))
    unit = data.astype("f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    hits = 0
    for q, found in got.items():
        scores = unit @ unit[q]
        scores[q] = -9
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5].tolist()
        hits += len({i for i, _ in found} & set(best))
        assert [s for _, s in found] == pytest.approx([scores[i] for i, _ in found])
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[0]] == [100, 101, 102, 103, 104]


def test_few_vectors_are_all_found(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["vec_id"], r["rank"]) for r in vector_search.nearest_neighbours(vectors).orderBy("rank").collect()] == [(2, 1), (1, 2)]
    assert vector_search.nearest_neighbours(vectors.limit(0)).count() == 0
