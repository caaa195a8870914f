"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the characters of its
words.  The models are sorted arrays of n-gram hashes with log probabilities,
searched for many positions at once.  A text takes the language whose model
needs the fewest nats per character; digits, punctuation and case don't count.

A text is rejected when even its best model does little better on it than on
scrambled words.  The limit lies midway between the two, as measured on words
of the training sample; short texts get the benefit of the doubt.

Defined cases: a text that is null or has no letter is ``und``, with score 0,
and is rejected.  Without any labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitide.llm.word_cache import small_slices

UNDETERMINED = "und"
ORDER = 5
#: Marks of a word's start and end, outside the range of characters.
START, END = 0x110000, 0x110001
#: Nats per character between two models that make one e times likelier in the score.
SCORE_UNIT = 0.05
#: Characters of average text that each text is thought to have besides its own when it may be rejected.
DOUBT = 40
#: Words judged at once; each needs about 1.5 KB of a worker's memory meanwhile.
WORDS_AT_ONCE = 20_000


def letters_only(text: Column) -> Column:
    """Lower-case words of letters and their combining marks, parted by single spaces; marks without a letter go."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?:^|[^\p{L}\p{M}])[^\p{L}]*", " "))


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of marked words, end to end, and each one's place in its word."""
    lengths = np.array([len(w) + 2 for w in words], "i8")
    ends = np.cumsum(lengths)
    codes = np.empty(ends[-1] if len(ends) else 0, "u8")
    place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    inner = (place > 0) & (place < np.repeat(lengths, lengths) - 1)
    codes[inner] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    codes[ends - lengths], codes[ends - 1] = START, END
    return codes, place


def _ngram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ORDER the hash of the n characters ending at each position."""
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = [mixed]
    for _ in range(ORDER - 1):
        before = np.concatenate([np.zeros(1, "u8"), hashes[-1][:-1]])
        joined = (before * np.uint64(0xBF58476D1CE4E5B9)) ^ mixed
        hashes.append((joined ^ (joined >> np.uint64(31))) * np.uint64(0x94D049BB133111EB))
    return hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class CharacterModel:
    """``grams[n]``: sorted hashes and log probabilities; ``contexts[n]``: sorted hashes and log back-off weights."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    usual: float = 0.0
    limit: float = 0.0

    @classmethod
    def fit(cls, words: list[str], counts: np.ndarray, alphabet: int) -> CharacterModel:
        codes, place = _characters(words)
        hashes = _ngram_hashes(codes)
        weight = np.repeat(counts.astype("f8"), [len(w) + 2 for w in words])
        grams, contexts, lower, unseen = [], [], None, 0.0
        # Each order's distinct n-grams: where one ends, how often it occurs, how many characters precede it.
        distinct = []
        for n in range(1, ORDER + 1):
            there = np.flatnonzero(place >= max(n - 1, 1))
            keys, first, group = np.unique(hashes[n - 1][there], return_index=True, return_inverse=True)
            distinct.append((keys, there[first], np.bincount(group, weight[there])))
        for n, (keys, ends, seen) in enumerate(distinct, 1):
            if n < ORDER:
                # Kneser-Ney: below the top a gram counts once per character before it; at a word's start nothing is before it.
                longer = hashes[n - 1][distinct[n][1]]
                before = np.bincount(_find(keys, longer)[0], minlength=len(keys))
                seen = np.where((place[ends] == n - 1) & (n > 1), seen, before)
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)
            context = hashes[n - 2][ends - 1] if n > 1 else np.zeros(len(keys), "u8")
            heads, group = np.unique(context, return_inverse=True)
            total = np.bincount(group, seen)
            spare = discount * np.bincount(group) / np.maximum(total, 1e-9)
            spare = np.minimum(spare, 1.0)
            if lower is None:
                below = np.full(len(keys), 1.0 / alphabet)
                unseen = float(np.log(spare[0] / alphabet))
            else:
                below = lower[1][_find(lower[0], hashes[n - 2][ends])[0]]
            chance = np.maximum(seen - discount, 0) / np.maximum(total[group], 1e-9) + spare[group] * below
            lower = (keys, chance)
            grams.append((keys, np.log(chance)))
            contexts.append((heads, np.log(spare)))
        return cls(grams, contexts, unseen)

    def nats(self, hashes: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """The nats that each character costs after those before it in its word."""
        out = np.zeros(len(place))
        open_ = np.flatnonzero(place > 0)
        for n in range(ORDER, 0, -1):
            here = open_[place[open_] >= n - 1]
            at, found = _find(self.grams[n - 1][0], hashes[n - 1][here])
            out[here[found]] -= self.grams[n - 1][1][at[found]]
            missed = here[~found]
            if n == 1:
                out[missed] -= self.unseen
                break
            at, known = _find(self.contexts[n - 1][0], hashes[n - 2][missed - 1])
            out[missed[known]] -= self.contexts[n - 1][1][at[known]]
            done = np.zeros(len(place), bool)
            done[here[found]] = True
            open_ = open_[~done[open_]]
        return out

    def word_nats(self, words: list[str]) -> np.ndarray:
        costs = [np.zeros(0)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            codes, place = _characters(words[start : start + WORDS_AT_ONCE])
            costs.append(np.add.reduceat(self.nats(_ngram_hashes(codes), place), np.flatnonzero(place == 0)))
        return np.concatenate(costs)


def _calibrate(model: CharacterModel, words: list[str], counts: np.ndarray) -> None:
    """Set the usual cost of a character, and the limit midway to that of scrambled words."""
    order = np.random.default_rng(0)
    sizes = (np.array([len(w) + 1 for w in words]) * counts).sum()
    scrambled = ["".join(order.permutation(list(w))) for w in words]
    model.usual = float((model.word_nats(words) * counts).sum() / sizes)
    model.limit = (model.usual + float((model.word_nats(scrambled) * counts).sum() / sizes)) / 2


def fit_languages(
    docs: DataFrame, max_texts: int = 1500, max_chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> dict[str, CharacterModel]:
    """A model per language of ``docs``, fitted on a bounded sample of labelled texts.

    The sample holds about ``max_texts`` texts a language, drawn by hash, and of
    each the words in its first ``max_chars`` letters and spaces; that bounds what
    reaches the driver, and a language with long texts only has a model too.  A
    fifth of the distinct words is held back to set the limit for rejection.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(F.col(lang_col).alias("_lang")).count()
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit(23)), F.lit(1_000_000)) / 1_000_000
    words = (
        # One row per language, each of which gets a model in memory anyway; texts are sampled where they are read.
        labelled.join(F.broadcast(counts), F.col(lang_col) == F.col("_lang"))
        .where(chance * F.col("count") < max_texts)
        .select(F.col("_lang").alias("lang"), F.explode(F.split(F.substring(letters_only(F.col(text_col)), 1, max_chars), " ")).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word").count()
        .toPandas()
        .sort_values(["lang", "word"])
    )
    alphabet = len(set("".join(words.word))) + 2
    models = {}
    for lang, own in words.groupby("lang"):
        held = (np.arange(len(own)) % 5 == 4) & (len(own) >= 50)
        models[lang] = CharacterModel.fit(own.word[~held].tolist(), own["count"].to_numpy()[~held], alphabet)
        check = own[held] if held.any() else own
        _calibrate(models[lang], check.word.tolist(), check["count"].to_numpy())
    return models


class _Judge:
    """Finds the best language of many texts at once."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.langs = sorted(models)
        self.models = [models[x] for x in self.langs]

    def __call__(self, letters: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is accepted."""
        words = pc.split_pattern(pc.fill_null(letters, ""), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        sizes = np.array([len(w) + 1 if w else 0 for w in distinct], "f8")
        if not self.models or not sizes.any():
            return [UNDETERMINED] * len(letters), np.zeros(len(letters)), np.zeros(len(letters), bool)
        costs = np.stack([m.word_nats(distinct) for m in self.models], 1)
        costs[sizes == 0] = 0
        index, begins = np.asarray(coded.indices), np.asarray(words.offsets)[:-1] - words.offsets[0].as_py()
        size = np.add.reduceat(sizes[index], begins)
        cost = np.add.reduceat(costs[index], begins, axis=0)
        each = cost / np.maximum(size, 1)[:, None]
        best, told = each.argmin(1), size > 0
        score = 1 / np.exp((each.min(1)[:, None] - each) / SCORE_UNIT).sum(1)
        usual, limit = (np.array([getattr(m, k) for m in self.models])[best] for k in ("usual", "limit"))
        accepted = told & ((cost.min(1) + DOUBT * usual) / (size + DOUBT) <= limit)
        return [self.langs[b] if t else UNDETERMINED for b, t in zip(best, told)], np.where(told, score, 0.0), accepted


def identify(docs: DataFrame, models: dict[str, CharacterModel], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, accepted``.

    ``score`` is the share of the best language among all, by nats per character.
    """
    judge = docs.sparkSession.sparkContext.broadcast(_Judge(models))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "letters"):
            lang, score, accepted = judge.value(batch["letters"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), letters_only(F.col(text_col)).alias("letters"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, models: dict[str, CharacterModel], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages, all columns unchanged."""
    judge = docs.sparkSession.sparkContext.broadcast(_Judge(models))

    @F.arrow_udf("boolean")
    def accepted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for letters in batches:
            parts = small_slices([pa.RecordBatch.from_arrays([letters], ["letters"])], "letters")
            yield pa.array(np.concatenate([np.zeros(0, bool), *(judge.value(part["letters"])[2] for part in parts)]))

    # Python gets the letters only; the rows themselves stay in the JVM.
    return docs.where(accepted(letters_only(F.col(text_col))))
