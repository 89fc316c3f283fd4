"""Runs of repeated words against a plain search of every period."""

import random

import pytest

from voltspan.llm.periodic_runs import find_runs, z_function

SCHEMA = "doc_id long, text string, runs string, id string, period string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


def plain_runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(min_words, 2 * period):
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def without_repeats(words, runs):
    repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def check(spark, rows, min_words):
    got = sorted((r["doc_id"] or 0, r["collapsed"], [tuple(x) for x in r["runs"]]) for r in find_runs(documents(spark, rows), min_words).collect())
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, min_words)
        want.append((doc_id or 0, without_repeats(words, runs), runs))
    assert got == sorted(want)


@pytest.mark.parametrize("min_words", [4, 7, 12])
def test_random_repeats(spark, min_words):
    rng = random.Random(min_words)
    rows = []
    for doc_id in range(150):
        words, size = [], rng.choice([3, 12, 40, 150, 400])
        while len(words) < size:
            block = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghijk") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40, 90]))]
            words += block * rng.choice([1, 1, 2, 3, 7])
        rows.append((doc_id, " ".join(words[:size])))
    check(spark, rows, min_words)


def test_odd_rows(spark):
    line = "one two three " * 6
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, line), (4, line), (4, "other text"), (None, line), (None, None), (5, "é é " * 20), (6, "same " * 20_000)]
    check(spark, [(i, t) for i, t in rows if i != 6], 12)
    (long,) = find_runs(documents(spark, rows[-1:])).collect()
    assert [tuple(r) for r in long["runs"]] == [(0, 1, 20_000)] and long["collapsed"] == "same"
    assert find_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_runs(documents(spark, rows), 3)


def test_z_function():
    assert z_function([1, 2, 1, 1, 2, 1, 2]) == [0, 0, 1, 3, 0, 2, 0]
    assert z_function([]) == []
