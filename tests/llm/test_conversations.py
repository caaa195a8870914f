"""The prefix trie against one built turn by turn from rebuilt texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from wikitide.llm import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows: list[tuple]) -> list[tuple]:
    turns, members, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, number, role, text in rows:
        role, text = role or "", text or ""
        turns[conv].append((number is not None, number or 0, hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest(), role, text))
    for own in turns.values():
        own.sort()
    for conv in sorted(turns):
        h = zlib.crc32(str(conv).encode()) % 4
        whole = tuple(t[3:] for t in turns.get(conv - conv % 20, [])[:h] + turns[conv][h:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += children[node] == 0
        saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        if node:
            for sums, own in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                sums[node[:-1]] += own
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


def trie(turns):
    conv = F.col("conv")
    return conversation_trie.prefix_trie(turns, conv - conv % 20, F.crc32(conv.cast("string").cast("binary")) % 4)


def test_trie_equals_one_of_rebuilt_texts(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SLICE", 3)
    monkeypatch.setattr(conversation_trie, "RUN", 16)
    r = random.Random(1)
    texts = ["Hello there", "yes", "", None, "no\nreally  no", "word " * 50]  # made-up chat turns
    rows = [(c, t, r.choice(["user", None]), texts[min(r.randrange(12), 5)]) for c in range(100) if c % 20 or c < 60 for t in range(r.choice([0, 1, 2, 3, 5, 9]))]
    rows += [(200 + c, t, "user", "yes") for c in range(40) for t in range(4)]  # one conversation many times
    rows += [(45, None, "user", "first"), (45, None, "user", "first"), (46, 1, "user", "again"), (47, 10**9, None, None)]
    rows += [(300, t, "user", f"turn {t}") for t in range(400)]
    turns = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn long, role string, text string, depth int, position string")
    assert sorted(tuple(f) for f in trie(turns).select(COLUMNS).collect()) == expected(rows)
    assert trie(turns.where("false")).count() == 0
