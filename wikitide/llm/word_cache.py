"""Token ids of texts, looked up by distinct part."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PartCache:
    """Remembers the ids of each distinct part of a text, as little-endian 32-bit integers.

    ``encode`` gives the ids of many parts.  Beyond ``limit`` parts the cache
    starts afresh, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int):
        self.encode_parts, self.limit, self.known = encode, limit, {}

    def runs(self, parts: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``parts``."""
        new = [p for p in parts if p not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known = {p: self.known[p] for p in parts if p in self.known}
        self.known.update(zip(new, self.encode_parts(new)))
        return [self.known[p] for p in parts]


class WordCache(PartCache):
    """Encodes texts part by part; ``split`` cuts a text where no token can cross.

    ``encode`` gets its parts in sorted order.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[bytes]], limit: int):
        super().__init__(encode, limit)
        self.split = split

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        parts = [self.split(t) for t in texts]
        used = set(chain.from_iterable(parts))
        self.runs([*sorted(used - self.known.keys()), *(used & self.known.keys())])
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def small_slices(batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``max_bytes`` of text each, or one row where a text is longer."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text_col]), 0)).astype("i8")
        ends, start = np.cumsum(sizes), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # The worker lives on, and what runs beside it or next needs the memory.
    pa.default_memory_pool().release_unused()
