"""Stages of the corpus pipeline on rows without an id or with a repeated one; all texts are made up for the test."""

import random

import corpus_pipeline
from candlewick.llm.toxicity import Lexicon


def test_rows_without_or_with_repeated_ids(spark, monkeypatch):
    rnd = random.Random(4)
    text = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(n))
    copied, near, passage, others = text(40), text(60), text(20), [text(30) for _ in range(6)]
    ids = [None, None, None, 7, 7, 7]
    rows = [*zip(ids, others, "uvwxyz"), (None, "nasty " * 9, "toxic"), (None, copied, "copy"), (None, copied, "copy"), (7, near, "near"), (None, near + " end", "near")]
    rows += [(None, f"{passage} {text(20)}", "passage"), (7, f"{passage} {text(20)}", "passage")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    monkeypatch.setattr(corpus_pipeline, "toxicity_lexicon", lambda *_: Lexicon({"nasty": 5.0}))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    found = docs.collect()
    assert sorted(r.source for r in found) == ["copy", "near", "passage", "passage", *"uvwxyz"]
    assert {(r.doc_id, r.text, r.source) for r in found} >= {*zip(ids, others, "uvwxyz")}
    assert sum(passage in r.text for r in found) == 1
