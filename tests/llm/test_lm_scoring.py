"""Scores of documents that no model was told about, and of those the models count."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewise.llm.lm_scoring import PAIR_WEIGHT, PRIOR, WORDS, document_scores, score


def made_up_rows(n):
    """Invented texts; even ones prefer other words than odd ones."""
    rng = random.Random(8)
    words = {True: [f"good{i}" for i in range(80)], False: [f"Other{i}" for i in range(80)]}
    return [
        (i, " ".join(rng.choice(words[(i % 2 == 0) == (rng.random() < 0.7)]) for _ in range(60)), i % 2 == 0, 1)
        for i in range(n)
    ]


def plain_loss(text, seen):
    """Loss per word under a bigram model counted on the texts ``seen``."""
    words, pairs = Counter(), Counter()
    for other in seen:
        own = other.lower().split()
        words.update(own)
        pairs.update(zip(own, own[1:], strict=False))
    own, loss = text.lower().split(), 0
    for at, word in enumerate(own):
        likely = (words[word] + PRIOR) / (words.total() + PRIOR * WORDS)
        if at:
            after = min(1, pairs[own[at - 1], word] / max(1, words[own[at - 1]]))
            likely = (1 - PAIR_WEIGHT) * likely + PAIR_WEIGHT * after
        loss -= math.log(likely)
    return loss / len(own)


SCHEMA = "doc_id INT, text STRING, good BOOLEAN, n INT"


def test_unseen_documents_are_told_apart(spark):
    odd = [(900, None, None, 1), (901, " ", True, 1), (902, "good1", None, 1), (902, "good1", None, 1)]
    df = spark.createDataFrame([*made_up_rows(400), *odd], SCHEMA)
    out = score(df, df.select("doc_id", F.when(F.col("doc_id") < 300, F.col("good")).alias("target")))
    assert out.columns == ["doc_id", "good", "n", "n_words", "target_loss", "rest_loss", "score"]
    rows = out.collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 404
    assert sum((got[i].score < 0) == got[i].good for i in range(300, 400)) >= 95
    assert got[900].score is None and got[901].n_words == 0 and got[902].score < 0
    assert score(df.limit(0), df.selectExpr("doc_id", "good target")).count() == 0


@pytest.mark.parametrize("chunk", [150, 1_000_000])
def test_losses_equal_plain_counting_without_the_document_itself(spark, chunk):
    rows = [*made_up_rows(40), (40, "good1 good1 good1 Good1", True, 1), (41, "x", False, 1)]
    rows += [(50 + i, rows[0][1], True, 1) for i in range(3)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    listed = df.filter("good OR doc_id < 9").selectExpr("doc_id", "good target")
    got, texts = score(df, listed, chunk, same_size=False).collect(), {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        others = {g: [t for i, t, good, _ in rows if good is g and i != r.doc_id] for g in (True, False)}
        assert r.target_loss == pytest.approx(plain_loss(texts[r.doc_id], others[True]), rel=1e-6)
        assert r.rest_loss == pytest.approx(plain_loss(texts[r.doc_id], others[False]), rel=1e-6)


@pytest.mark.parametrize("targets", [60, 1940])
def test_texts_of_one_kind_score_near_zero(spark, targets):
    # Made-up texts, all drawn from the same words, few of them common.
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(80))) for i in range(2200)]
    df = spark.createDataFrame(rows, "doc_id INT, text STRING")
    side = F.when(F.col("doc_id") < 2000, F.col("doc_id") < targets)
    got = score(df, df.select("doc_id", side.alias("target"))).filter("doc_id >= 2000")
    assert abs(got.agg(F.avg("score")).first()[0]) < 0.1


def test_every_document_is_scored(spark, data_dir):
    got = document_scores(spark, f"{data_dir}/sf0.001")
    assert got.count() == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
