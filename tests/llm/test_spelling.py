"""Spelling variants against a comparison of all pairs of words."""

import random
import re

import pytest

from voltspan.llm import spelling

SCHEMA = "doc_id long, text string, form string, n string, word string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts):
    counts = {}
    for text in texts:
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()):
            if len(word) >= 7:
                counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    stems = ["".join(rng.choice("aàÀb") for _ in range(rng.randint(6, 9))) for _ in range(40)]
    words = [s for s in stems for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    # Made-up misspellings of misspellings, with counts that chain.
    words += ["stationen"] * 250 + ["stationan"] * 25 + ["statoonan"] * 2 + ["STATIONEN"] * 2 + ["ÀÀÀÀÀÀÀÀ", "àààààààà"] * 3
    words += ["z" * 5000, "z" * 5001] * 2
    rng.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 -", "short words"]


@pytest.mark.parametrize("filter_bytes", [16, spelling.FILTER_BYTES])
def test_variants_match_all_pairs(spark, texts, monkeypatch, filter_bytes):
    # A filter that is far too small lets nearly all edits through, which must not show.
    near_words = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda vocabulary: near_words(vocabulary, filter_bytes))
    used = texts if filter_bytes > 16 else [re.sub("z{99,}", "", t or "") for t in texts]
    assert {tuple(r) for r in spelling.group_variants(documents(spark, used)).collect()} == plain_variants(used)


def test_no_words(spark):
    assert spelling.group_variants(documents(spark, [])).count() == 0
    assert spelling.group_variants(documents(spark, [None, "once upon", "oncehere"])).count() == 0
