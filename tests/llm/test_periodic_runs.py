"""Repeated blocks against a search over all periods and starts, on made-up word sequences."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tick_signals.llm import periodic_runs


def all_runs(words: list[int], min_length: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > at and len(stretch) >= max(min_length, 3 * period) and not smaller:
                found.append((at, len(stretch), period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    chosen = random.Random(11)
    for _ in range(80):
        words: list[int] = []
        while len(words) < chosen.randint(0, 220):
            block = [chosen.randrange(chosen.choice([1, 2, 3, 40])) for _ in range(chosen.randint(1, chosen.choice([3, 12, 50])))]
            words += (block * chosen.randint(1, 5))[:chosen.randint(1, 150)]
            words += words[-chosen.randint(1, 60):] if chosen.random() < 0.3 else []
        for min_length in (24, 7):
            assert periodic_runs.find_runs(np.array(words, np.int64), min_length) == all_runs(words, min_length)


def test_a_very_long_text_of_one_block_is_one_run():
    found = periodic_runs.without_repetition("a b " * 300_000)
    assert found["runs"] == [{"start": 0, "length": 600_000, "period": 2}] and found["collapsed"] == "a b"


def test_every_row_gives_one_result(spark):
    rows = [(1, "x " + "tick tock " * 15 + "y"), (1, None), (2, ""), (2, " \n"), (None, "é é " * 24), (3, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS start")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [
        (1, 1, 1, 30, 2, 15000, sha("1,30,2\n"), sha("x tick tock y")), (None, 1, 0, 24, 1, 24000, sha("0,24,1\n"), sha("é é")),
        (3, 0, None, None, None, None, sha(""), sha("a b c")), *[(key, 0, None, None, None, None, sha(""), sha("")) for key in (1, 2, 2)],
    ]
    assert sorted(map(tuple, periodic_runs.repetition_digests(docs).collect()), key=str) == sorted(want, key=str)
    assert periodic_runs.repetition_digests(docs.limit(0)).count() == 0
