"""Removal of repeated passages against a plain search of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from wikitide.llm.fm_index import WordIndex
from wikitide.llm.passage_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows: list[tuple], size: int) -> dict:
    """By row: the words, and those left when windows of smaller ids are gone."""
    docs = [(-(2**63) if i is None else i, i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for key, _, words in docs:
        for j in range(len(words) - size + 1):
            window = tuple(words[j : j + size])
            first[window] = min(first.get(window, key), key)
    out = []
    for key, i, words in docs:
        gone = set()
        for j in range(len(words) - size + 1):
            if first[tuple(words[j : j + size])] < key:
                gone.update(range(j, j + size))
        out.append((i, len(words), sorted(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return Counter(map(repr, out))


@pytest.mark.parametrize(("size", "many", "page_bytes"), [(13, 1000, 3000), (13, 0, 3000), (4, 1000, 10**7), (2, 1, 2000)])
def test_windows_of_earlier_documents_go(spark, size, many, page_bytes):
    r = random.Random(size)
    made = lambda n: [r.choice("abcdefgh") * r.randint(1, 3) for _ in range(n)]
    passages = [made(r.randint(5, 60)) for _ in range(6)]  # made-up texts that documents share
    rows = []
    for i in range(60):
        words = made(r.randint(0, 40)) + r.choice(passages) + made(r.randint(0, 30)) + r.choice(passages)
        rows.append((i, r.choice([" ", "\n\t ", "  "]).join(words)))
    rows += [(60, None), (61, ""), (62, " \n "), (None, rows[3][1]), (63, rows[3][1]), (63, rows[3][1]), (64, "w" * 100_000), (65, " ".join(made(9000)))]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, page int, shard string")
    found = drop_repeated_passages(docs, size, many=many, page_bytes=page_bytes).collect()
    assert Counter(repr((f.doc_id, f.n_words, [j for run in f.removed for j in range(run.start, run.end)], f.kept_text)) for f in found) == expected(rows, size)
    assert drop_repeated_passages(docs.where("false"), size).count() == 0


def test_word_index_finds_every_run():
    r = np.random.default_rng(0)
    for length, names in ((1, 3), (2, 2), (5, 3), (13, 2)):
        sizes = r.integers(0, 24, 120)
        index = WordIndex(r.integers(0, names, sizes.sum()).astype("u8"), sizes, length)
        text = index.text.tolist()
        runs = Counter(tuple(text[i : i + length]) for i in range(len(text) - length + 1) if 0 not in text[i : i + length])
        place, low, high = index.runs()
        assert len(place) == sum(runs.values())
        for p, a, b in zip(place, low, high):
            run = text[p : p + length]
            assert b - a == runs[tuple(run)] and all(text[o : o + length] == run for o in index.order[a:b])
