"""The corpus pipeline over a small table with odd rows. Texts and keys in them are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerlens.llm.queries import token_models
from ledgerlens.llm.secret_scan import find_secrets, mask

SENTENCES = {
    "en": "the people of this town walked along the river and talked about the weather in the evening with their friends",
    "de": "die leute dieser stadt gingen am fluss entlang und sprachen abends mit ihren freunden über das wetter im herbst",
}
ITEM = "which of the nine brass lanterns did the keeper carry down to the frozen harbour before sunrise"
KEY = "q7Rz0LmX9vTb2KpW4sYd8NcG" + "-" + "0123456789abcdef" * 2


def text_of(draw, lang, words=90):
    return " ".join(draw.choice(SENTENCES[lang].split()) for _ in range(words))


def rows_of(draw, labelled=True):
    rows = [(i, text_of(draw, lang), lang if labelled else None) for i, lang in enumerate(["en", "de"] * 30)]
    known = dict(clean=text_of(draw, "en"), leaked=f"{text_of(draw, 'en')} {ITEM} {text_of(draw, 'en')}",
                 twin=text_of(draw, "de"), key=f"{text_of(draw, 'en')} {KEY} {text_of(draw, 'en')}")
    rows += [(500, known["clean"], None), (500, known["leaked"] + " more", None), (None, known["leaked"], "en"),
             (None, known["key"], "en"), (None, known["twin"], "de"), (700, known["twin"], "de"), (701, None, "en"), (702, "", None)]
    return rows, known


def run(spark, folder, rows):
    docs = [(i, text, lang, "web", len(text or ""), "kept") for i, text, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, _id string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return [(r.doc_id, r.decoded) for r in corpus_pipeline.run(spark, str(folder)).collect()]


def test_all_stages_over_odd_rows(spark, tmp_path):
    rows, known = rows_of(random.Random(3))
    found = run(spark, tmp_path, rows)
    texts = [t for _, t in found]
    assert (500, known["clean"]) in found
    assert texts.count(known["twin"]) == 1
    assert not any(ITEM in t for t in texts)
    assert (None, known["key"].replace(KEY, "[secret][secret]")) in found or (None, known["key"].replace(KEY, "[secret]-[secret]")) in found
    assert {i for i, _ in found} >= set(range(60))
    assert {701, 702}.isdisjoint(i for i, _ in found)


def test_corpus_without_languages(spark, tmp_path):
    rows, known = rows_of(random.Random(4), labelled=False)
    found = run(spark, tmp_path, [(i, text, None) for i, text, _ in rows])
    assert {i for i, _ in found} >= {*range(60), 500, 701, 702}


def test_all_of_a_key_is_found(spark, data_root):
    ratios = token_models(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    text = f"see {KEY} and docs/manual/token={'c0ffee' * 4}x there"
    left = mask(text, find_secrets(text, ratios), "*")
    assert left == "see *-* and docs/manual/* there"
