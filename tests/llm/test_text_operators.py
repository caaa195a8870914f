"""The text operators against plain Python on small odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wikitide.llm import exact_dedup, langid, line_dedup, mixing, ngram_join, sentencepiece_codec, sharding, token_blocks, url_filter
from wikitide.llm.queries import URL_RULES, tokenizer_file

SCHEMA = "doc_id long, text string, source string, lang string, kept string, component long"


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = words(1, 30_000)
    near = words(2, 100)
    return [
        None, "", " \n\t ", "one", "One", "one two", "Größe x y ▁ z", "a  b\n\nc ", " ".join(near), " ".join(near[:-4]), " ".join(near), " ".join(near).upper(),
        " ".join(long), " ".join(long[:-50]), "Posted by 12 on\nown line", *[f"Posted by {i} on\n{w}" for i, w in enumerate(words(3, 12))],
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "en", "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs, texts):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in found.items() if r.kept)


def test_similar_documents_are_linked(docs, texts):
    def shingles(t):
        w = (t or "").replace("\n", " ").replace("\t", " ").lower().split(" ")
        w = [x for x in w if x]
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b) and a and b:
                    least[i] = min(least[i], least[j])
    found = {r.doc_id: r for r in ngram_join.link_similar(docs).collect()}
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [(len(s), c) for s, c in zip(sets, least)]


def test_crowd_of_near_copies_is_one_component(spark):
    base = words(5, 120)
    rows = [(i, " ".join(base[: i % 50] + [f"x{i}"] + base[i % 50 + 1 :])) for i in range(90)]
    found = ngram_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 90


def test_only_sets_that_may_be_similar_meet(spark):
    # N-gram 7 is shared by sets of unlike sizes; 5 comes too late in set 6 for what is left of it.
    rows = [(1, 100, [7, 1]), (2, 300, [7, 2]), (3, 100, [9, 8]), (4, 104, [8, 3]), (5, 101, [5]), (6, 100, [*range(20, 35), 5])]
    described = spark.createDataFrame(rows, "set long, n_shingles long, first array<long>")
    assert {tuple(r) for r in ngram_join._meetings(described, 80).collect()} == {(8, 3), (8, 4)}


def test_summed_minima_bound_the_overlap():
    r = np.random.default_rng(0)
    for _ in range(20):
        pool = r.integers(0, 2**64, 400, "u8")
        sets = [np.unique(r.choice(pool, int(r.integers(3, 300)))) for _ in range(40)]
        near = ngram_join.may_be_similar([ngram_join.point(s) for s in sets], np.array([len(s) for s in sets]), 30)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                bits = ngram_join.cell_bits(min(len(a), len(b)))
                if ngram_join.enough(len(np.intersect1d(a, b)), len(a), len(b), 30):
                    assert near[i, j] and near[j, i]
                folded = [np.sort(x >> np.uint64(64 - bits)).astype("i8") for x in (a, b)]
                counted = sum((Counter(folded[0].tolist()) & Counter(folded[1].tolist())).values())
                assert ngram_join.summed_minima(folded)[0, 1] == counted >= len(np.intersect1d(a, b))


def test_sets_joined_by_wrong_pairs_only_stay_apart(spark, monkeypatch):
    # Few groups: points of unlike sets look alike, and pairs are refuted.
    monkeypatch.setattr(ngram_join, "cell_bits", lambda size: 6)
    base = words(6, 200)
    rows = [(i, " ".join(w if j % (60 - i) else f"x{i}" for j, w in enumerate(base))) for i in range(50)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for _, t in rows]
    least = list(range(50))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    found = {r.doc_id: r.component_id for r in ngram_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(50)] == least and len(set(least)) > 1


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), s) for i in range(3000) for s in [("a", "b", "c", None)[min(i % 9, 3)]]]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source, taken = {i: s for i, _, s in rows}, Counter()
    for r in found:
        taken[source[r.doc_id]] += r.taken
        assert r["size"] == r.doc_id % 40 and r.taken <= 3 * r["size"]
    target = {source[r.doc_id]: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - t) <= 0.01 * t and t <= 3 * size for s, (t, size) in target.items())


def test_small_source_stays_in_a_large_mix(spark):
    rows = [(i, "w " * 3300, "large") for i in range(100)] + [(100, "one two", "small"), (101, "four", "small")]
    found = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[100].target == 9 and (found[100].taken, found[101].taken) == (6, 3)
    assert sum(r.taken for r in found.values()) == 330_003


def test_mixed_documents_are_whole(spark):
    rows = [(i, " ".join(words(i, 50 + i)), "ab"[i % 2]) for i in range(20)] + [(20, " ".join(words(20, 4000)), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"weights": (1, 1, 0.1)}
    taken = {r.doc_id: r for r in mixing.mix_sources(docs, **options).collect()}
    found = Counter((r.doc_id, r.text, r.source) for r in mixing.mixed_documents(docs, **options).collect())
    assert set(found) <= set(rows) and found[rows[20]] == 1 and 0 < taken[20].taken < 2000
    for row in rows[:20]:
        r = taken[row[0]]
        assert abs(found[row] * r["size"] - r.taken) <= r["size"] / 2


def test_recurring_lines_go(docs, texts):
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert found[0].text is None and found[1].text == ""
    assert found[14].text == "own line" and found[14].n_dropped == 1
    assert found[12].text == texts[12]


def test_lines_with_the_same_opening_but_another_end_stay(spark):
    opening = "In this part of the report"
    rows = [(i, f"{opening} {w} was seen\n{opening} all {i} pages count") for i, w in enumerate(words(7, 30))]
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: t.split("\n")[0] for i, t in rows}


def test_lines_that_differ_in_a_name_go(spark):
    rows = [(i, f"Posted by {w} in the news section\n{w} wrote {v} of it") for i, (w, v) in enumerate(zip(words(10, 20), words(11, 20)))]
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in found} == {i: (t.split("\n")[1], 1) for i, t in rows}


def test_a_name_usual_in_its_place_is_no_field(spark):
    names = [*words(20, 20), *["Ann"] * 12]
    rows = [(i, f"Posted by {w} in the news section" if i < 21 else f"Posted by {w} {' '.join(words(i, 4))}") for i, w in enumerate(names)]
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_dropped} == set(range(20))


def test_only_lines_alike_are_compared_word_by_word(spark, monkeypatch):
    sizes = {}

    def written(frame, name):
        table = line_dedup_written(frame, name)
        sizes[name] = table.count()
        return table

    line_dedup_written = line_dedup.written
    monkeypatch.setattr(line_dedup, "written", written)
    names = words(10, 300)
    rows = [(i, f"Posted by {w} in the news section\nPosted by {' '.join(words(100 + i, 5))}") for i, w in enumerate(names)]
    found = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.n_dropped == 1 for r in found)
    assert sizes["lines"] == 600 and sizes["lines-alike"] == len(set(names))


def test_short_lines_stay_when_the_corpus_grows(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "concat('own', id, 'x y\n', if(id % 250 = 0, 'Yes.', if(id % 25 = 1, 'Menu', 'z'))) as text")
    found = line_dedup.drop_recurring_lines(rows.withColumn("text", F.translate("text", "0123456789", "abcdefghij"))).collect()
    assert all(("Yes." in r.text) == (r.doc_id % 250 == 0) and "Menu" not in r.text for r in found)


def test_shards_fit(spark, docs, texts):
    rows = spark.range(500).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) as text")
    found = sharding.assign_shards(rows, 2000).collect()
    size = Counter()
    for r in found:
        size[r.shard] += r.n_bytes
    assert len(found) == 500 and max(size.values()) <= 2000 and all(size[r.shard] == r.shard_bytes for r in found)
    assert sum(2.0 ** -len(s) for s in size) <= 1
    assert sharding.assign_shards(docs, 1000).count() == len(texts)


def test_token_blocks_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json").decode()
    path = os.path.join(scratch, "blocks")
    token_blocks.write_token_blocks(docs, path, content, 2, block_ids=1000)
    found = sorted(token_blocks.document_checksums(token_blocks.read_token_blocks(spark, path)).collect())
    start, library = 0, Tokenizer.from_str(content)
    for i, (r, t) in enumerate(zip(found, texts, strict=True)):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_tokens_of_letters_that_end_in_marks(spark, scratch):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(content)
    texts = [f"a{c}. {c}!? {c}b, {c}" for c in "İ\u0958\ufb2eéßΣ中"]
    path = os.path.join(scratch, "blocks")
    token_blocks.write_token_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, content, 2)
    found = {r.doc_id: r.ids_crc32 for r in token_blocks.document_checksums(token_blocks.read_token_blocks(spark, path)).collect()}
    ids = [library.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert found == {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in enumerate(ids)}


def test_packed_ids_are_read_at_any_position():
    ids = np.random.default_rng(1).integers(0, 2**17, 1001).astype("u4")
    packed = token_blocks.pack(ids, 17)
    assert len(packed) == (1001 * 17 + 7) // 8
    assert (token_blocks.unpack(packed, 17, 37, 999) == ids[37:999]).all()


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_codec.encode_pieces(docs, model)
    found = {r.doc_id: r for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode_pieces(encoded, model).collect()}
    assert found[0].ids is None and decoded[0] is None
    for i, t in enumerate(texts[1:], 1):
        assert found[i].ids == library.encode(t)
        assert decoded[i] == t.replace("▁", " ")


def test_encoding_leaves_no_words_in_a_worker(spark, docs):
    model = tokenizer_file("piece_bpe_32k.model")
    sentencepiece_codec.encode_pieces(docs, model).collect()

    def remembered(batches):
        list(batches)
        encoder, known = sentencepiece_codec._codec(model)
        yield pa.RecordBatch.from_arrays([pa.array([len(known.known) + len(encoder.fitting)])], ["n"])

    assert {r.n for r in docs.select("doc_id").mapInArrow(remembered, "n long").collect()} == {0}


def test_encoding_cuts_few_texts_into_words_at_once(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    sentencepiece_codec._codec(model)
    rows = SimpleNamespace(mapInArrow=lambda encode, schema: encode)
    encode = sentencepiece_codec.encode_pieces(SimpleNamespace(select=lambda *columns: rows), model)
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array([" ".join(words(12, 2000))] * 600)], ["doc_id", "text"])
    tracemalloc.start()
    n = sum(len(b) for b in encode(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 600 and peak < 80_000_000


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    models = langid.fit_languages(docs.where("doc_id % 2 = 0"))
    found = langid.identify(docs.where("doc_id % 2 = 1"), models).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95
    assert sum(r.accepted for r in found) / len(found) > 0.98
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "\u0301 1\u0301 \u0302\u0301")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in langid.identify(odd, models).collect()} == {("und", 0.0, False)}
    assert langid.identify(odd, {}).count() == 4


def test_language_of_long_texts_only_gets_a_model(spark):
    rows = [(1, " ".join(words(8, 6000)), "long"), (2, " ".join(words(9, 100)), "short")]
    assert set(langid.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))) == {"long", "short"}


def test_urls(spark):
    urls = [None, "no scheme", "https://WWW.Example.com/en/1?x#y", "http://example.com/en/2", "http://a.net/fr/", "http://a.net/de/x", "https://b.org"]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()}
    assert (found[0].host, found[0].path, found[1].host) == ("", "", "")
    assert [(found[i].host, found[i].rule, found[i].verdict) for i in (2, 3, 4)] == [
        ("www.example.com", "www.example.com/en/", "allow"), ("example.com", "example.com/en/", "block"), ("a.net", "net/fr/", "block"),
    ]
    assert all(r.verdict in ("allow", "block") for r in found.values()) and found[5].rule is None


def test_empty_tables(docs):
    none = docs.where("false")
    for operator in (exact_dedup.exact_duplicates, ngram_join.link_similar, mixing.mix_sources, line_dedup.drop_recurring_lines, lambda d: sharding.assign_shards(d, 9)):
        assert operator(none).count() == 0
