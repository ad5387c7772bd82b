"""Stages of the corpus pipeline on small tables. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, n_chars int"


def test_documents_without_a_label_get_the_predicted_language(spark):
    random.seed(3)
    words = {"en": "the and thing with that ready weather".split(), "de": "der und nicht schön über zwischen Straße".split()}
    rows = [(2 * k + (x == "de"), " ".join(random.choices(words[x], k=30)), x if k < 200 else None, 0) for k in range(220) for x in words]
    docs = spark.createDataFrame([*rows, (900, "12 !", None, 4)], DOCS)
    found = {x["doc_id"]: x["lang"] for x in corpus_pipeline.written_language(spark, docs, "").collect()}
    assert found == {doc_id: "de" if doc_id % 2 else "en" for doc_id, *_ in rows}


def test_a_repeated_doc_id_loses_no_text_of_its_own(spark):
    random.seed(6)
    one, two, three = (" ".join(f"{x}{random.randrange(1000)}" for _ in range(60)) for x in "abc")
    rows = [(1, one), (2, f"{one} more"), (2, two), (2, two), (3, f"{two} more"), (4, three), (4, f"{three} more"), (None, one), (5, "x y z"), (5, "u v w")]
    docs = spark.createDataFrame([(doc_id, text, "en", len(text)) for doc_id, text in rows], DOCS)
    found = [(x["doc_id"], x["text"][0]) for x in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(1, "a"), (2, "b"), (4, "c"), (5, "u"), (5, "x"), (None, "a")]
