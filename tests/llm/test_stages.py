"""The steps that keep or drop whole documents, on odd rows with clashing names."""

from __future__ import annotations

import random

from wikitide.llm import exact_dedup, langid, mixing, ngram_join

COLUMNS = "doc_id long, text string, lang string, source string, key string, copies int, letters string, copy int, _Text string, page int"


def _documents(spark):
    r = random.Random(2)
    syllables = {"xa": ["ba", "lo", "mi", "ta"], "xb": ["gru", "zek", "pfi", "sch"]}  # two made-up languages
    text = lambda lang: " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 3))) for _ in range(60))
    rows = [(i, text(lang), lang, "ab"[i % 2]) for i in range(80) for lang in [("xa", "xb")[i % 2]]]
    rows += [(100, rows[4][1], "xa", "a"), (101, rows[5][1] + " gru", "xb", None), (102, None, None, "a"), (103, "", "xa", "a"), (104, "12 !", None, "b"), (103, "", "xa", "a"), (None, rows[6][1], None, None)]
    return spark.createDataFrame([(*row, "k", 7, "l", 8, "t", 9) for row in rows], COLUMNS), rows


def test_each_step_keeps_whole_rows(spark):
    docs, rows = _documents(spark)
    told = langid.keep_identified(docs, langid.fit_languages(docs))
    assert told.schema == docs.schema
    assert sorted(str(r.doc_id) for r in told.collect()) == sorted(str(i) for i, t, *_ in rows if t and "!" not in t)

    single = exact_dedup.drop_exact_duplicates(docs)
    assert single.columns == docs.columns
    found = single.collect()
    assert sorted(r.text or "" for r in found) == sorted({t or "" for _, t, *_ in rows}) and {r.key for r in found} == {"k"}

    apart = ngram_join.drop_near_duplicates(docs)
    assert apart.columns == docs.columns
    assert {100, 101} & {r.doc_id for r in apart.collect()} == set()

    mixed = mixing.mixed_documents(docs, weights=(1, 1))
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    for step in (exact_dedup.drop_exact_duplicates, ngram_join.drop_near_duplicates, mixing.mixed_documents, lambda d: langid.keep_identified(d, langid.fit_languages(d))):
        assert step(docs.where("false")).count() == 0
