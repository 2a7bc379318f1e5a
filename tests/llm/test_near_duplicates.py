"""Near duplicates against comparing all pairs, on texts made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from cartwheel.llm import near_duplicates as nd
from cartwheel.llm.components import component_labels

RANDOM = np.random.default_rng(5)
WORDS = [f"w{n}" for n in range(3000)]


def text_of(length):
    return " ".join(RANDOM.choice(WORDS, length))


def changed(text, times):
    words = text.split()
    for place in RANDOM.choice(len(words), times, replace=False):
        words[place] = "changed"
    return " ".join(words)


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def classes_by_all_pairs(rows):
    label = {n: n for n, _ in rows}
    for a, text_a in rows:
        for b, text_b in rows:
            x, y = shingles(text_a), shingles(text_b)
            if a < b and x and len(x & y) >= 0.8 * len(x | y):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {n: new if own == old else own for n, own in label.items()}
    return label


def corpus():
    texts = []
    for length in (6, 40, 300, 300, 2000):
        base = text_of(length)
        texts += [base, base.upper() + "!", *(changed(base, length // 150) for _ in range(4)),
                  changed(base, length // 12 + 1)]
    passage = text_of(60)  # in many texts that are otherwise different
    texts += [f"{passage} {text_of(50)}" for _ in range(20)]
    return list(enumerate(texts + ["", None, "!!!", "!!!", "two words", "Two, words"]))


def test_rows_that_share_an_id_keep_their_own_classes(spark):
    first, second = text_of(200), text_of(200)
    rows = [(1, first), (1, second), (2, changed(first, 1)), (3, changed(second, 1)), (4, second), (None, first)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, nd.near_duplicate_classes(table).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (None, None)]
    kept = [r.text for r in nd.without_near_duplicates(table).collect()]
    assert sorted(kept) == sorted([first, second, first])  # neither text is lost


def test_classes_equal_comparing_all_pairs(spark):
    rows = corpus()
    table = spark.createDataFrame([(n, t, 0) for n, t in rows], "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(table).collect()}
    assert got == classes_by_all_pairs(rows)
    kept = nd.without_near_duplicates(table)
    assert {r.doc_id for r in kept.collect()} == set(got.values()) and kept.columns == table.columns


def test_members_of_a_bucket_in_different_classes_are_compared(spark):
    base = text_of(100)
    texts = [(n, f"{base} end{n}" if n < 7 else f"{' '.join(base.split()[:50])} end{n}") for n in range(1, 10)]
    groups = spark.createDataFrame([(n, [5, n + 10]) for n in range(1, 10)], "first_id long, bands array<long>")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)], "node long, label long")
    found = nd.pairs_between_classes(groups, labels, spark.createDataFrame(texts, "doc_id long, text string"), 0.8, 5)
    # 7, 8 and 9 are too short to be like the rest.
    assert sorted(map(tuple, found.collect())) == [
        (1, 4), (1, 5), (1, 6), (2, 4), (2, 5), (2, 6), (3, 4), (3, 5), (3, 6), (4, 6), (5, 6), (7, 8), (7, 9), (8, 9)]


def test_chains_of_changes_are_followed_to_their_end(spark):
    words = text_of(200).split()
    rows = []
    for number in range(60):  # each differs from the next in two words, from the last in most
        words[3 * number:3 * number + 2] = [f"c{number}", f"d{number}"]
        rows.append((number * 37 % 60, " ".join(words)))
    got = {r.doc_id: r.class_id for r in
           nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == classes_by_all_pairs(sorted(rows))


def test_pairs_within_a_family_of_similar_texts_are_found(spark):
    template = text_of(400)
    rows = []
    for number in range(150):  # strangers share 0.77 of their shingles, the two texts of a number 0.82
        common = " ".join(f"c{number}x{n}" for n in range(18))
        rows += [(number + 1000 * side, " ".join([template, common, *(f"s{side}n{number}x{n}" for n in range(44))]))
                 for side in (0, 1)]
    got = {r.doc_id: r.class_id for r in
           nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {n: n % 1000 for n, _ in rows}


def test_repeated_text_is_found(spark):
    rows = []
    for number in range(20):
        text = text_of(400)
        rows += [(number, text), (number + 100, " ".join([text] * 10))]
    got = {r.doc_id: r.class_id for r in
           nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {n: n % 100 for n, _ in rows}


def test_null_and_repeated_ids_and_nothing(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "x"), (1, "a b c d e f"), (1, "a b c d e f")], schema)
    got = sorted(nd.near_duplicate_classes(rows).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1), (1, 1), (None, None), (None, None)]
    assert nd.without_near_duplicates(rows).count() == 3
    assert nd.near_duplicate_classes(rows.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 301, dtype=np.uint64)
    one, other = elements[:200], elements[100:]
    weights = RANDOM.uniform(0.2, 3.5, 301)
    both = nd.dart_signatures(np.concatenate([one, other]), np.concatenate([weights[:200], weights[100:300]]),
                              np.array([200, 200]), 4000)
    expected = weights[100:200].sum() / weights[:300].sum()
    assert abs((both[0] == both[1]).mean() - expected) < 0.03


def test_components_of_paths_and_stars(spark):
    path = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 160)]
    found = component_labels(spark.createDataFrame(path + star + [(200, 200)], "a long, b long")).collect()
    assert {r.node: r.label for r in found} == {**{n: 0 for n in range(41)}, **{n: 100 for n in range(100, 160)}}


def test_rarity_counts_every_text(spark):
    texts = spark.range(25_000).selectExpr("concat('a b c d ', id % 10) AS text")
    counts = nd._shingle_counts(texts, 5)
    assert sorted(counts[counts > 0]) == [2_500] * 10
