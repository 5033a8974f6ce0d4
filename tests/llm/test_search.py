"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from pricelake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    documents, size = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in queries:
        scored = []
        for doc, counts in held:
            m = 25 + 75 * counts.total() * documents // size if size else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize(("docs_at_once", "strata", "block"), [(20_000, 16, 20_000), (30, 1, 3)])
def test_equals_scores_of_every_document(spark, monkeypatch, docs_at_once, strata, block):
    for name, value in (("INDEX_DOCS", docs_at_once), ("FIRST_STRATA", strata), ("BLOCK_QUERIES", block)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "Ärger", "ärger", "x1", "中文", "naïve", *("w%d" % i for i in range(60))]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.choice((4, 68))]) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    docs = [(i - 50, text(rng.choice((1, 3, 8, 40, 300)))) for i in range(250)] + [(900 + i, "w1 w2 copies") for i in range(30)] + [(1000, None), (1001, ""), (1002, "?!")]
    queries = [(i, text(rng.randrange(1, 30))) for i in range(12)] + [(50, "w1 w1 copies"), (51, None), (52, "unheard"), (53, "...")]
    found = search.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(docs, queries, 10)


def test_whole_folder(spark, odd_dir):
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in read("benchmark").select("item_id", "text").collect()]
    assert {tuple(r) for r in search.benchmark_matches(spark, odd_dir).collect()} == expected(docs, queries, 10)


def test_empty_tables_and_null_ids(spark):
    docs, queries = spark.createDataFrame([(None, "a b", 1), (7, "c", 2), (8, "d", 2)], "doc_id long, text string, score long"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search.best_documents(docs, queries).collect()] == [(1, 1, None)]
    assert search.best_documents(docs.limit(0), queries).collect() == []
    assert search.best_documents(docs, queries.limit(0)).collect() == []
