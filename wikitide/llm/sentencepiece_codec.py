"""SentencePiece encoding and decoding with forward states shared by prefix.

Words keep the mark ``▁`` of the space before them and no piece crosses such a
mark, so each distinct marked word is encoded once.  The distinct words are
sorted, which is the depth-first order of their trie, and the forward pass of a
word starts from the states of the prefix it shares with the word before.

The model is of the byte-pair kind.  There the best path to a position is fixed
by its last piece: the only one that merging would leave beside the last piece
of the rest.  So a state is one piece, in place of a best score.

Defined cases: a null text has null ids and decodes to null; an empty text has
none.  A ``▁`` in a text counts as a space, as in the library.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitide.llm.word_cache import WordCache, small_slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: What would join words that MARKED_WORD parts.
CROSSING = re.compile(f".\n|\n.|[^{MARK}]{MARK}")
#: Bytes of text that a worker cuts into words at once.
SLICE = 2_000_000


class PieceEncoder:
    """The pieces of a byte-pair SentencePiece model and their merge order."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)}
        self.id = {library.id_to_piece(i): i for i in ids if i not in special}
        self.byte_id = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        crossing = [p for p in self.id if CROSSING.search(p)]
        if crossing:
            raise ValueError(f"pieces cross words: {crossing[:3]}")
        # Merges happen by falling score.  Even numbers, so that a turn can be just after another.
        merged = sorted((p for p in self.id if len(p) > 1), key=lambda p: -library.get_score(self.id[p]))
        self.turn = {p: 2 * n for n, p in enumerate(merged)}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in merged:
            self._find_halves(piece)
        # Every ending of a piece, and whether it is a piece itself.
        self.endings = {p[i:]: p[i:] in self.halves for p in self.halves for i in range(len(p) - 1)}
        self.fitting: dict[tuple[str, str], bool] = {}
        # What each id decodes to.
        self.bytes = [library.id_to_piece(i).replace(MARK, " ").encode() if i not in special else b"" for i in ids]
        for b, i in enumerate(self.byte_id):
            self.bytes[i] = bytes([b])

    def _find_halves(self, piece: str) -> None:
        """The two parts whose merge makes a piece; a piece that merging never makes gets none."""
        parts = list(piece)
        while len(parts) > 2:
            merges = [(self.turn[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.turn]
            if not merges:
                return
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self.halves[piece] = (parts[0], parts[1])

    def fits(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side.

        The merges that made them are undone, latest first; at no time may a
        merge across the border have been due.
        """
        known = self.fitting.get((left, right))
        if known is not None:
            return known
        key, turn, halves = (left, right), self.turn, self.halves
        due = len(turn) * 2
        while True:
            across = turn.get(left + right)
            if across is not None and across < due:
                fits = False
                break
            if left not in halves and right not in halves:
                fits = True
                break
            if left in halves and (right not in halves or turn[left] > turn[right]):
                due, left = turn[left], halves[left][1]
            else:
                # of equal merges the left one comes first, which here is the one across
                due, right = turn[right] + 1, halves[right][0]
        if len(self.fitting) > 1_000_000:
            self.fitting.clear()
        self.fitting[key] = fits
        return fits

    def encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """The ids of sorted words, as little-endian 32-bit integers."""
        last: list[str] = [""]  # the last piece of the best path to each position of the word at hand
        before, endings, fits = "", self.endings, self.fits
        for word in words:
            if word.startswith(MARK * 2):
                # Runs of spaces share one score and merge from the left, which no single state can tell.
                yield array("i", self.library.encode(word[1:].replace(MARK, " "))).tobytes()
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(len(last), len(word) + 1):
                starts, start = [end - 1], end - 2
                while start >= 0 and (whole := endings.get(word[start:end])) is not None:
                    if whole:
                        starts.append(start)
                    start -= 1
                while (start := starts.pop()) and not fits(last[start], word[start:end]):
                    pass
                last.append(word[start:end])
            before, at, path = word, len(word), []
            while at:
                piece = last[at]
                at -= len(piece)
                if piece in self.id:
                    path.append(self.id[piece])
                else:
                    path.extend(self.byte_id[b] for b in reversed(piece.encode()))
            path.reverse()
            yield array("i", path).tobytes()


@lru_cache(maxsize=1)
def _codec(model: bytes) -> tuple[PieceEncoder, WordCache]:
    encoder = PieceEncoder(model)

    def marked_words(text: str) -> list[str]:
        return MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []

    return encoder, WordCache(marked_words, encoder.encode_sorted, 350_000)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, ids, n_tokens, exact``.

    ``exact`` says whether the ids decode to the text again.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words = _codec(model)
        for batch in small_slices(batches, "text", SLICE):
            texts = batch["text"]
            runs = words.encode(t or "" for t in texts.to_pylist())
            ends = np.cumsum([0, *(len(r) // 4 for r in runs)]).astype("i4")
            flat = pa.array(np.frombuffer(b"".join(runs), "<i4"))
            ids = pa.ListArray.from_arrays(pa.array(ends), flat, mask=texts.is_null())
            exact = [a == b for a, b in zip(decode_ids(ids, encoder.bytes), texts.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pc.list_value_length(ids), pa.array(exact)], ["doc_id", "ids", "n_tokens", "exact"])
        # The worker lives on, and the steps that run in it next need the memory.
        words.known, encoder.fitting = {}, {}

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, n_tokens int, exact boolean")


def decode_ids(ids: pa.ListArray, piece_bytes: list[bytes]) -> list[str | None]:
    """The texts of lists of ids."""
    pieces = pa.array(piece_bytes, pa.binary()).take(ids.flatten())
    offsets = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype("i4")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pieces), b"").to_pylist()
    # the first word's mark stands for no space
    return [None if null else b.decode("utf-8", "replace")[1:] for b, null in zip(joined, ids.is_null().to_pylist())]


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document: ``doc_id, text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _codec(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(decode_ids(batch["ids"], encoder.bytes), pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, "doc_id long, text string")
