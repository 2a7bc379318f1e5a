"""Token ids, packed sequences and token files, against the tokenizers library used directly.

The texts are made up for the tests.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir, scratch_dir
from tokenizers import Tokenizer

from cartwheel.llm import packing, token_files, tokens
from cartwheel.llm.tokens import PieceEncoder, piece_encoder, tokenizer_path

ODD_TEXTS = ["", None, " ", "  a  b \n\n c ", "a\n b", "x \t y", "日本語 のテスト <|endoftext|> hi", "a  <|endoftext|>  b", "it's  'select  ",
             "same text", "same text", "long " * 3000, "\x1c a \x1c b", "tail "]


def direct_ids(text, end):
    ids = Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], dtype="<u4").tobytes()


def direct_ids_of_all(texts):
    library = Tokenizer.from_file(tokenizer_path())
    return [np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4").tobytes() for text in texts]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "not used") for n, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "again"), (None, "no id", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encoder_equals_the_library():
    got = piece_encoder(tokenizer_path()).encode(ODD_TEXTS)
    assert [ids + b"\0\0\0\0" for ids in got] == [direct_ids(text, 0) for text in ODD_TEXTS]


def test_encoder_equals_the_library_for_any_mix_of_characters(monkeypatch):
    parts = ["a", "word", " ", " ", " ", "\n", "\t", ".", "'s", "42", "é", "ß", "слово", "日本", "\u00a0", "\u2003", "\u3000",
             "“", "—", "\x1c", "\x85", "\0", "🙂", "<|endoftext|>"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(parts, size)) for size in random.integers(0, 30, 4000)]
    # Few pieces and texts at a time, so that pieces are dropped and met again.
    monkeypatch.setattr(tokens, "MAX_PIECES", 200)
    monkeypatch.setattr(tokens, "TEXT_BYTES", 5000)
    got = PieceEncoder(tokenizer_path()).encode(texts)
    assert [ids + b"\0\0\0\0" for ids in got] == direct_ids_of_all(texts)


def test_encoder_gives_the_library_each_word_once():
    encoder, given = PieceEncoder(tokenizer_path()), []

    class Library:
        def encode_batch_fast(self, texts, library=encoder._tokenizer, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder._tokenizer = Library()
    for _ in range(3):
        encoder.encode(["first second third second third, a b"] * 50)
    assert sum(map(len, given)) == len("first second third third, a b")


def test_packing_places_every_token_once(spark, documents):
    pieces = packing.pack_documents(documents, tokenizer_path(), capacity=64).toPandas()
    whole = {}
    for key, own in pieces.dropna(subset=["doc_id"]).groupby(["doc_id"]):
        if key[0] != 3:
            own = own.sort_values("piece")
            assert list(own["start"]) == [0, *own["length"].cumsum()[:-1]]
            assert (own["length"][1:] == 64).all()
            whole[int(key[0])] = b"".join(own["ids"])
    assert whole == {n: direct_ids(t, 2) for n, t in enumerate(ODD_TEXTS) if n != 3}
    assert (pieces["doc_id"] == 3).sum() == 2 and pieces["doc_id"].isna().sum() == 1
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    sequences = packing.packed_sequences(spark.createDataFrame(pieces.astype({"doc_id": "float"})))
    assert sum(len(row.ids) for row in sequences.collect()) == 4 * pieces["length"].sum()


def test_packing_nothing(documents):
    assert packing.pack_documents(documents.limit(0), tokenizer_path()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_length_and_wastes_little(seed):
    lengths = np.minimum(np.random.default_rng(seed).lognormal(3, 1, 3000).astype(int) + 1, 100)
    histogram = np.bincount(lengths, minlength=101)
    plan = packing.plan_sequences(histogram, 100)
    used = np.zeros(101, dtype=int)
    for pattern, times in plan.items():
        assert sum(pattern) <= 100
        np.add.at(used, list(pattern), times)
    assert (used == histogram).all()
    assert sum(plan.values()) <= -(-lengths.sum() // 100) + 1


def test_documents_are_packed_nearly_without_waste():
    texts = pq.read_table(f"{data_dir('odd')}/documents.parquet", columns=["text"])["text"].to_pylist()
    lengths = [len(ids) // 4 + 1 for ids in piece_encoder(tokenizer_path()).encode(texts)]
    pieces = [n - (n - 1) // 1024 * 1024 for n in lengths] + [1024] * sum((n - 1) // 1024 for n in lengths)
    histogram = np.bincount(pieces, minlength=1025)
    plan = packing.plan_sequences(histogram, 1024)
    assert sum(plan.values()) <= sum(times for _, times in packing.best_fit(histogram, 1024)) + 2


def test_token_files_round_trip(spark, documents):
    path = f"{scratch_dir()}/files"
    token_files.write_token_files(documents, path, tokenizer_path())
    rows = token_files.checksums(token_files.read_token_files(spark, path)).collect()
    rows.sort(key=lambda row: row.start)
    order = [row.doc_id for row in rows]
    assert order == sorted(order, key=lambda n: -1 if n is None else n)
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id]
        assert row.ids_crc32 == zlib.crc32(direct_ids(text, 0))
        assert (row.start, row.n_tokens) == (start, len(direct_ids(text, 0)) // 4)
        start += row.n_tokens


def test_token_files_filter_reaches_the_scan(spark, documents):
    path = f"{scratch_dir()}/files"
    token_files.write_token_files(documents, path, tokenizer_path())
    one = token_files.read_token_files(spark, path).where("doc_id = 10")
    assert one.count() == 1
    assert "EqualTo(doc_id,10)" in one._jdf.queryExecution().toString()


def test_token_files_of_nothing(spark, documents):
    path = f"{scratch_dir()}/files"
    token_files.write_token_files(documents.limit(0), path, tokenizer_path())
    assert token_files.read_token_files(spark, path).count() == 0
