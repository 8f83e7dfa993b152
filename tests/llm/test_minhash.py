"""Near copies against a comparison of every pair of small made-up texts."""

import random
from itertools import combinations

import numpy as np

from tickwise.llm.minhash import linked_classes, near_copies, signature
from tickwise.llm.ngram_join import distinct_documents
from tickwise.llm.shingles import mix

SCHEMA = "doc_id long, text string, cluster string, n long"  # two columns share names with inner ones


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _by_pairs(rows, width, percent):
    sets = [_shingles(r[1], width) for r in rows]
    label = [r[0] for r in rows]
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return {(r[0], len(s), c, r[0] == c) for r, s, c in zip(rows, sets, label)}


def _chained_texts(chance, chains, length):
    """Texts that each differ from the one before by a word, so that only neighbours are similar."""
    rows = []
    for _ in range(chains):
        words = [f"w{chance.randrange(5000)}" for _ in range(60)]
        for _ in range(length):
            words[chance.randrange(60)] = f"w{chance.randrange(5000)}"
            rows.append(" ".join(words))
    return rows


def test_equals_comparing_every_pair(spark):
    chance = random.Random(4)
    texts = _chained_texts(chance, 4, 25) + ["", None, "  \n ", "One two", "one TWO", "one two three", "one two"]
    rows = [(i * 3, t, "c", 1) for i, t in enumerate(texts)]
    chance.shuffle(rows)
    found = near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), percent=80, block_docs=6)
    assert {tuple(r) for r in found.collect()} == _by_pairs(rows, 5, 80)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(None, text, "", 0), (7, text, "", 0), (7, text, "", 0), (5, text + " more", "", 0), (9, None, "", 0)]
    found = sorted((tuple(r) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(None, 26, None, True), (7, 26, 5, False), (7, 26, 5, False), (5, 27, 5, True), (9, 0, 9, True)], key=str)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_share_of_equal_coordinates_estimates_similarity():
    numbers = mix(np.arange(3000, dtype=np.uint64))
    one, other = signature(numbers[:2000], 512), signature(numbers[500:2500], 512)
    assert abs((one == other).mean() - 1500 / 2500) < 0.08


def test_only_pairs_with_a_leading_set_are_compared():
    sets = [np.arange(20, dtype=np.uint64)] * 3 + [np.arange(50, 60, dtype=np.uint64)]
    assert len(set(linked_classes(sets, np.array([True, False, False, False]), 80)[:3])) == 1
    assert len(set(linked_classes(sets, np.array([False, False, False, True]), 80))) == 4


def test_dropping_copies_leaves_every_column_as_it_is(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(3, text, 70, "x"), (4, text, 71, "y"), (5, None, 72, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, document string")
    assert sorted(tuple(r) for r in distinct_documents(docs).collect()) == [rows[0], rows[2]]
