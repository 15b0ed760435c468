"""Collocations against reference SQL and brute force; the small texts are made up for the test."""

import random
import re
from collections import Counter

import duckdb
import pytest

from candlewick.llm import phrases as module
from candlewick.llm.phrases import COLLOCATIONS_SQL, collocations, phrase_counts
from candlewick.llm.queries import document_collocations


def test_collocations_of_documents(spark, sf0001):
    sql = duckdb.connect()
    sql.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    want = sql.execute(COLLOCATIONS_SQL).fetchall()
    assert want and sorted(map(tuple, document_collocations(spark, sf0001).collect())) == sorted(want)


@pytest.mark.parametrize("most_words,least", [(3, 2), (4, 3), (2, 1)])
def test_counts_over_shards(spark, monkeypatch, most_words, least):
    monkeypatch.setattr(module, "CHUNK_BYTES", 500)
    rnd = random.Random(most_words)
    words = ["Ka", "lo", "né", "中", "x-y", "a\xa0b"]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", "  ", "\t", " ", ". ", "\n", ","]) for _ in range(n))
    rows = [(k % 70, text(rnd.randrange(40)), rnd.choice(["en", None, "und", "fr"]), "x", 1) for k in range(100)]
    rows += [(None, None, "en", "x", 1), (200, "", "de", "x", 1), (201, " ., \n", None, "x", 1), (202, text(20_000), "long", "x", 1)]
    want = Counter()
    for _, t, lang, _, _ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in t or "")):
            found = re.findall(r"[^ \t]+", piece)
            want[lang or "und", 0, ""] += len(found)
            want.update((lang or "und", k, " ".join(found[i:i + k])) for k in range(1, most_words + 1) for i in range(len(found) - k + 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, chunk int")
    got = {tuple(r)[:3]: r.n for r in phrase_counts(docs, most_words, least).collect()}
    assert got == {k: n for k, n in want.items() if n and (n >= least or not k[1])}


def test_lowest_cut_and_contained_phrases(spark):
    docs = spark.createDataFrame([(k, "a b c. b. b c", "en") for k in range(10)] + [(99, "c", "en")], "doc_id long, text string, lang string")
    found = {r.phrase: (r.a, r.l, r.r, r.n, r.score) for r in collocations(docs).collect()}
    # "a b" is only found in "a b c"; "b c" has half of its places there.
    assert found == {"a b c": (10, 10, 21, 61, 476_190)}
    assert collocations(docs.limit(0)).count() == 0
