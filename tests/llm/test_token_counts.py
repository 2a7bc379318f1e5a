"""Token counts of the transducer against those that the sentencepiece library gives.

Texts are made up for the tests from parts that often join, often don't, or aren't in the vocabulary.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece

from cartwheel.llm import token_counts
from cartwheel.llm.token_counts import TokenCounter, vocabulary_path

PARTS = [" ", " ", "t", "h", "e", "a", "n", "i", "g", "the", "ing", "er", "S", ".", "1", "0", "\n", "\0", "é", "ﬁ",
         "日", "本", "▁", "😀", "<s>", "</s>", "<0x0A>"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())


def made_up_texts(count: int, longest: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, longest))) for _ in range(count)]


def test_counts_equal_the_library(library):
    texts = made_up_texts(5000, 60, 1) + [" " * n + "the" + " " * n for n in range(40)]
    got = TokenCounter(vocabulary_path()).count(pa.array(texts))
    assert got.tolist() == [len(ids) for ids in library.encode(texts)]


def test_texts_longer_than_a_window_and_full_tables(library, monkeypatch):
    monkeypatch.setattr(token_counts, "WINDOW_CHARS", 1000)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 500)
    texts = ["a" * 5000, " " * 4000, "日" * 3000, *made_up_texts(20, 3000, 2), *made_up_texts(200, 20, 3)]
    got = TokenCounter(vocabulary_path()).count(pa.array(texts))
    assert got.tolist() == [len(ids) for ids in library.encode(texts)]


def test_every_row_is_counted(spark, library):
    texts = ["An example.", "An example.", None, "", "é " * 3000]
    rows = [(n, text, 9) for n, text in enumerate(texts)] + [(None, "x", 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_counts.token_counts(documents, vocabulary_path(), limit=4096).collect()
    expected = []
    for doc_id, text, _ in rows:
        size = len(library.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), size, size > 4096))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert token_counts.token_counts(documents.limit(0), vocabulary_path(), limit=1).count() == 0
