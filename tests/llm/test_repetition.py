"""Periodic runs against a brute-force version, for whole texts and for texts cut into tiles."""

from __future__ import annotations

import hashlib
import random

from nestkey.llm.repetition import run_summaries


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[i] == words[i + d] for i in range(start, start + length - d))
                          for d in range(1, q))
            if end > start and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_summary(text: str | None) -> tuple:
    words = (text or "").split()
    runs = plain_runs(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    texts = ("".join(f"{s},{n},{q}\n" for s, n, q in runs),
             " ".join(w for i, w in enumerate(words) if i not in dropped))
    return (len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts))


def texts() -> list[str | None]:
    made = random.Random(11)
    out = [None, "", " \t\n", "ha " * 400, "one", "é é é é é é", "a b " * 3, "a b " * 4 + "a"]
    for size in (20, 90, 300, 700):
        for period in (1, 3, 17, size // 5):
            words = [made.choice("abcdefgh") for _ in range(size)]
            begin = made.randrange(size // 2)
            for i in range(begin + period, made.randrange(size // 2, size)):
                words[i] = words[i - period]
            out.append("  ".join(words) + "\n")
    return out + out[-2:]


def test_runs_equal_brute_force_whole_and_in_tiles(spark):
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts())] + [(None, "x y " * 9, 1, "k")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int, document string")
    expected = sorted(((i, *plain_summary(text)) for i, text, *_ in rows), key=str)
    for limits in ({}, {"long_text": 30, "tile_words": 64}):
        found = run_summaries(docs.repartition(3), **limits).collect()
        assert sorted(map(tuple, found), key=str) == expected, limits
    assert run_summaries(docs.limit(0)).count() == 0
