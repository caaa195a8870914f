"""Token ids in bit-packed block files.

A tokenised corpus is a Parquet table of blocks in ascending document order.
A block packs the ids of whole documents back to back in the fewest bits that
hold the vocabulary (``packed``, lowest bit first) and says where each document
ends (``ends``), so a reader unpacks a block, or any run of ids in it, with a
few numpy calls.  ``part`` and ``part_offset`` place the block in the corpus.

Defined cases: a null text counts as empty and has the end id alone.  Rows of a
repeated id follow each other, ordered by their text's hash; null ids come first.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wikitide.llm.word_cache import PartCache, small_slices

BLOCKS = (
    "part int, part_offset long, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (unsigned 32-bit) in ``bits`` bits each."""
    return np.packbits(_bits(ids.astype("<u4").view("u1"), 32)[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` up to ``stop``, reading only their bytes."""
    first = start * bits
    data = np.frombuffer(packed, "u1")[first // 8 : (stop * bits + 7) // 8]
    flat = np.unpackbits(data, bitorder="little")[first % 8 :][: (stop - start) * bits]
    wide = np.zeros((stop - start, 32), "u1")
    wide[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(wide.ravel(), bitorder="little").view("<u4")


def _bits(data: np.ndarray, width: int) -> np.ndarray:
    return np.unpackbits(data, bitorder="little").reshape(-1, width)


@lru_cache(maxsize=1)
def _before_punctuation() -> str:
    """The pattern of a word with closing punctuation that the tokenizer parts from it.

    Some letters, such as ``İ``, end in a combining mark once they are normalised
    and in lower case.  A mark and the punctuation after it are one part.
    """
    letters = (c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "L")
    marked = [c for c in letters if unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] == "M"]
    return rf"(?s)^(.*[^\P{{L}}{''.join(marked)}])([.,;:!?]+)$"


def _parts(words: pa.Array) -> pa.ListArray:
    """Words parted from their closing punctuation, as the tokenizer does after most letters; ASCII in lower case."""
    parts = pc.split_pattern(pc.replace_substring_regex(words, _before_punctuation(), r"\1 \2"), " ")
    flat = parts.flatten()
    plain = pc.and_(pc.string_is_ascii(flat), pc.invert(pc.match_substring(flat, "<|")))
    return pa.ListArray.from_arrays(parts.offsets, pc.if_else(plain, pc.ascii_lower(flat), flat))


def _take_runs(ids: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs that lie end to end in ``ids``, those numbered in ``index``, end to end, and where each begins and the last ends."""
    size = sizes[index]
    bounds = np.concatenate([[0], np.cumsum(size)])
    places = np.repeat((np.cumsum(sizes) - sizes)[index] - bounds[:-1], size)
    places += np.arange(bounds[-1])
    return ids[places], bounds


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PartCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)

    def encode(parts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in library.encode_batch_fast(parts, add_special_tokens=False)]

    return PartCache(encode, 1_000_000)


def _encode_texts(texts: pa.Array, encoder: PartCache) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and where each text ends; each distinct part of a word is looked up once."""
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    parts = _parts(coded.dictionary)
    coded_parts = parts.flatten().dictionary_encode()
    runs = encoder.runs(coded_parts.dictionary.to_pylist())
    ids, sizes = np.frombuffer(b"".join(runs), "<u4"), np.array([len(r) // 4 for r in runs], "i8")
    ids, bounds = _take_runs(ids, sizes, np.asarray(coded_parts.indices))
    ids, bounds = _take_runs(ids, np.diff(bounds[np.asarray(parts.offsets)]), np.asarray(coded.indices))
    return ids, bounds[np.asarray(words.offsets)[1:] - words.offsets[0].as_py()]


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 65_536, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs``, end each document with ``end_id`` and write the blocks to ``path``.

    ``tokenizer`` is the JSON text of a lower-casing tokenizer that drops white
    space.  A block is closed once it holds ``block_ids`` ids.
    """
    bits = int(_vocabulary_size(tokenizer) - 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, runs, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(runs), "<u4")
            ends = np.cumsum([len(r) // 4 for r in runs])
            return pa.RecordBatch.from_pydict(
                {"part": [part], "part_offset": [offset], "n_ids": [len(ids)], "bits": [bits], "doc_ids": [doc_ids], "ends": [ends], "packed": [pack(ids, bits)]},
                schema=pa.schema([("part", pa.int32()), ("part_offset", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())]),
            )

        for batch in small_slices(batches, "text"):
            ids, ends = _encode_texts(batch["text"], encoder)
            for doc_id, run in zip(batch["doc_id"].to_pylist(), np.split(ids, ends[:-1])):
                doc_ids.append(doc_id)
                runs.append(run.tobytes() + end)
                size += len(run) + 1
                if size >= block_ids:
                    yield block()
                    offset, doc_ids, runs, size = offset + size, [], [], 0
        if runs:
            yield block()

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(blocks, BLOCKS)
        .write.parquet(path)
    )


def _vocabulary_size(tokenizer: str) -> int:
    content = json.loads(tokenizer)
    return 1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])])


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of ids before each in the whole corpus."""
    blocks = spark.read.parquet(path)
    # One row per written partition, however large the corpus.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    return blocks.join(starts, "part").withColumn("start", F.col("part_start") + F.col("part_offset"))


def document_checksums(blocks: DataFrame) -> DataFrame:
    """One row per document of ``read_token_blocks``: ``doc_id, start, n_tokens, ids_crc32``."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack(b["packed"], b["bits"], 0, b["n_ids"])
                ends = np.array(b["ends"], "i8")
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(b["start"] + begins),
                        pa.array(ends - begins),
                        pa.array([zlib.crc32(ids[i:j]) for i, j in zip(begins, ends)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("doc_ids", "ends", "n_ids", "bits", "start", "packed").mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
