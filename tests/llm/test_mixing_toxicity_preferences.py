"""Source mixing, toxicity scores and preference examples, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import mixing, toxicity
from cartwheel.llm.preferences import preference_examples


def raked_by_hand(tokens, exponent):
    weights = tokens / tokens.sum()
    targets = []
    for axis in range(2):
        share = tokens.sum(axis=1 - axis) ** exponent
        targets.append(share / share.sum())
    for _ in range(500):
        weights = weights * (targets[0] / weights.sum(axis=1))[:, None]
        weights = weights * (targets[1] / weights.sum(axis=0))[None, :]
    rates = weights / tokens
    return rates / rates.max(), 1 / (rates.max() * tokens.sum())


def test_probabilities_meet_the_targets(spark):
    tokens = np.array([[900.0, 100, 50], [200, 300, 10], [40, 10, 5]])
    sources, langs = ["a", None, "c"], ["x", "y", None]
    rows = [(sources[i], langs[j], int(tokens[i, j]), "old") for i in range(3) for j in range(3)]
    table = spark.createDataFrame(rows, "source string, lang string, n long, inclusion_probability string")
    expected, share = raked_by_hand(tokens, 0.5)  # the largest sample that needs no combination whole
    got = mixing.with_probabilities(table, F.col("n"), {"source": F.col("source"), "lang": F.col("lang")}, 0.5, share)
    for row in got.collect():
        assert row.inclusion_probability == pytest.approx(
            expected[sources.index(row.source), langs.index(row.lang)], rel=0.01)
    assert mixing.with_probabilities(table.limit(0), F.col("n"), {"source": F.col("source")}).count() == 0


def test_a_tiny_combination_does_not_thin_out_the_rest(spark):
    rows = [(s, t, 1000 * (n + 1) * (m + 2)) for n, s in enumerate("abc") for m, t in enumerate("xyz")]
    table = spark.createDataFrame([*rows, (None, None, 1)], "source string, lang string, n long")
    got = mixing.with_probabilities(table, F.col("n"), {"source": F.col("source"), "lang": F.col("lang")}).collect()
    kept = sum(r.n * r.inclusion_probability for r in got)
    assert kept == pytest.approx(0.6 * sum(r.n for r in got), rel=0.01)
    assert all(0.4 < r.inclusion_probability <= 1 for r in got)
    assert [r.inclusion_probability for r in got if r.source is None] == [pytest.approx(1, abs=0.01)]


def test_draws_follow_the_probability(spark):
    drawn = spark.range(20_000).where(mixing.drawn(F.lit(0.3), 5, F.col("id")))
    assert abs(drawn.count() - 6000) < 300
    assert spark.range(50).where(mixing.drawn(F.lit(1.0), 5, F.col("id"))).count() == 50


def labelled_texts(count, seed):
    draw = random.Random(seed)
    words, bad = [f"w{n}" for n in range(2000)], ["grubble", "snorkface", "blatherer", "muckhead"]
    for number in range(count):
        text = draw.choices(words, k=draw.choice([5, 80, 2000]))
        toxic, loud = number % 6 == 0, number % 5 == 0
        for word in draw.sample(bad, 2) if toxic else []:
            text.insert(draw.randrange(len(text)), word)
        yield number, " ".join(text).upper() if loud else " ".join(text), int(loud), int(toxic)


def test_chain_on_held_out_texts(spark):
    rows = spark.createDataFrame(list(labelled_texts(1500, 1)), "doc_id long, text string, loud int, toxic int")
    chain = toxicity.fit_chain(rows.select("doc_id", "text"), rows.drop("text"), ["loud", "toxic"])
    new = spark.createDataFrame(list(labelled_texts(600, 2)), "doc_id long, text string, loud int, toxic int")
    wrong = toxicity.score_documents(new, chain, ["loud", "toxic"]).where(
        "is_toxic <> (toxic = 1) OR is_loud <> (loud = 1)").count()
    assert wrong <= 6


def test_scores_without_examples_and_with_odd_texts(spark):
    texts = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (None, "a", None), (2, "word " * 50_000, "z")],
                                  "doc_id long, text string, is_toxic string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    chain = toxicity.fit_chain(texts, none, ["toxic"])
    scored = toxicity.score_documents(texts, chain, ["toxic"]).collect()
    assert len(scored) == 4 and not any(r.is_toxic for r in scored)
    assert toxicity.score_documents(texts.limit(0), chain, ["toxic"]).count() == 0


TURNS = "conv_id long, turn long, role string, text string"


def test_preference_examples(spark):
    start = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi")]
    chosen = spark.createDataFrame([*start, *start, (1, 2, "assistant", "Hello!"), (2, 0, "user", None),
                                    (3, 0, "user", "alone"), (None, 0, "user", "lost")], TURNS)
    rejected = spark.createDataFrame([(1, 2, "assistant", "What?"), *start, (1, 3, "user", "Oh."),
                                      (2, 0, "user", ""), (None, 0, "user", "lost")], TURNS)
    got = {r.conv_id: r for r in preference_examples(chosen, rejected).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one.shared_turns == 2
    assert one.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n"
    assert one.chosen == "<|assistant|>\nHello!<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_mask] == ["Hello!<|end|>"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_mask] == ["What?<|end|>"]
    assert one.rejected.endswith("<|user|>\nOh.<|end|>\n")
    assert (got[2].shared_turns, got[2].chosen, got[2].chosen_mask) == (1, "", [])
    assert preference_examples(chosen.limit(0), rejected).count() == 0
