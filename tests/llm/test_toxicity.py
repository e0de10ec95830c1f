"""The toxicity machine on made-up texts with invented insults."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import toxicity

#: Invented words that stand for insults in these tests.
INSULTS = ["grobnik", "snarfle", "blorgh", "wuzzock"]
SCHEMA = "doc_id long, text string, toxic string, margin string, draw long"


def sentence(draw: random.Random, extra: str = "") -> str:
    words = ["".join(draw.choices("ba ke li mo nu ra se ti vo zu the and ing".split(), k=draw.randint(1, 4))) for _ in range(9)]
    if extra:
        words.insert(draw.randint(0, 9), extra)
    return " ".join(words).capitalize() + "."


def disguised(draw: random.Random, word: str) -> str:
    return draw.choice([word, word.upper() + "!!", "-".join(word), " ".join(word), word[:3] + "q" + word[3:], f'"{word}",'])


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    texts = {}
    for i in range(900):
        parts = [sentence(draw) for _ in range(draw.randint(1, 8))]
        if i % 3 == 0:
            word = draw.choice(INSULTS)
            parts.insert(draw.randint(0, len(parts)), sentence(draw, word if i < 600 else disguised(draw, word)))
        texts[i] = " ".join(parts)
    return texts


def test_held_out_texts(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in corpus.items()], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 600"), labels)
    found = {r["doc_id"]: r for r in toxicity.score_texts(docs.where("doc_id >= 600"), model).collect()}
    assert len(found) == 300 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found.values())
    hits = sum(found[i]["predicted"] for i in found if i % 3 == 0)
    alarms = sum(found[i]["predicted"] for i in found if i % 3)
    assert hits >= 90 and alarms <= 4, (hits, alarms)

    odd = spark.createDataFrame([(1, None, "", "", 0), (None, "", "", "", 0), (2, "... !", "", "", 0), (2, "... !", "", "", 0),
                                 (3, "a", "", "", 0), (4, "é" * 100_000, "", "", 0), (5, corpus[1] * 500 + " grobnik", "", "", 0)], SCHEMA)
    got = toxicity.score_texts(odd, model).collect()
    assert sorted(((r["doc_id"] or 0), r["predicted"]) for r in got) == [(0, 0), (1, 0), (2, 0), (2, 0), (3, 0), (4, 0), (5, 1)]
    assert toxicity.score_texts(odd.limit(0), model).collect() == []


def test_without_usable_labels(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in list(corpus.items())[:5]], SCHEMA)
    labels = spark.createDataFrame([(i, 0) for i in range(5)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels) is None and toxicity.fit(docs.limit(0), labels.limit(0)) is None
    assert toxicity.score_texts(docs, None).agg(F.sum("predicted")).first()[0] == 0
