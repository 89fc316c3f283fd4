"""Language by rank-order profiles: counts against a plain version, held-out accuracy and odd rows."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from voltspan.llm import language
from voltspan.llm.queries import document_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string, n long"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", 0) for r in rows], SCHEMA)


def plain_counts(text):
    counts = collections.Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {word} "
        counts.update(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i : i + n] != " ")
    return counts


@pytest.mark.parametrize("piece", [3, 1 << 20])
def test_sequences_match_plain_counts(monkeypatch, piece):
    monkeypatch.setattr(language, "PIECE", piece)
    for text in ["", " ", "a", "a b", "Über-uns  3x _y_", "don't\nSTOP \ud800 İstanbul", "12 3"]:
        codes, counts = language.sequence_counts(text)
        names = ["".join(chr(int(c) >> s & 0x1FFFFF) for s in (42, 21, 0) if int(c) >> s) for c in codes]
        assert dict(zip(names, counts.tolist())) == plain_counts(text)


def test_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, data_dir).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    held = [r for r in rows if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    assert len(held) > 100
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "die und der", "de")]
    rows += [(4, None, "en"), (5, "", None), (6, " 12 !", "de"), (None, "und der Hund", None), (7, "the " * 200_000, None), (8, "字", None)]
    docs = documents(spark, rows)
    profiles = language.learn_profiles(docs, F.lit(True))
    assert profiles.languages == ["de", "en"]
    got = language.identify_languages(docs, profiles).collect()
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got}
    assert len(got) == len(rows)
    assert {k: v[0] for k, v in found.items()} == {1: "en", 2: "de", 3: "de", 4: "und", 5: "und", 6: "und", None: "de", 7: "en", 8: "de"}
    assert found[4][1] == found[8][1] == 0 and found[1][1] > found[3][1] > 0


def test_nothing_to_learn_from(spark):
    none = language.learn_profiles(documents(spark, [(1, "text", None)]), F.lit(True))
    assert [tuple(r) for r in language.identify_languages(documents(spark, [(2, "text", "en")]), none).collect()] == [(2, "und", 0.0)]
    assert language.identify_languages(documents(spark, []), none).count() == 0
