"""Text operators against brute-force versions, on small documents made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickwise.llm import decontamination, licenses, ngram_join, packing, quality, sharding, token_counts, token_files, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]
BASE = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, BASE), (2, BASE + " tail"), (3, BASE.upper()), (4, BASE.replace("word60", "other")), (5, None), (6, ""), (7, "two words"),
    (8, "two words"), (9, "x" * 5000), (10, " \n\t "), (11, "é ü 日本 " * 400), (12, BASE), (12, BASE), (None, BASE), (13, "a  b\n\nc </s> <|endoftext|>"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "row", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string, component_id int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def shingles(text, width):
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similarity_join_matches_all_pairs(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, width=4, percent=85, block_ngrams=150).collect()}
    sets = [(i, shingles(t, 4)) for i, t in TEXTS if i is not None]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    assert got == {(i, len(s), component[i]) for i, s in sets} | {(None, 117, None)}


def test_copies_and_near_copies_are_compared_in_small_groups(spark, monkeypatch):
    near = [" ".join("other" if k == i else f"word{k}" for k in range(120)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate([BASE] * 60 + near)), "doc_id long, text string")
    groups, large, compare = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0), ngram_join.neighbourhoods

    def counted(size, *others):
        groups.add(1)
        large.add(int(len(size) > 40))  # two blocks of 10, with room for uneven ones
        return compare(size, *others)

    monkeypatch.setattr(ngram_join, "neighbourhoods", counted)
    found = ngram_join.similar_documents(docs, block_docs=10).collect()
    assert len(found) == 120 and {r.component_id for r in found} == {0}
    assert groups.value > 0 and large.value == 0


def test_one_document_of_each_class_stays(docs, empty):
    kept = ngram_join.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6, 7, 9, 10, 11, 13]
    assert ngram_join.distinct_documents(empty).count() == 0


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_texts(spark):
    other, third = BASE.replace("word", "term"), BASE.replace("word", "name")
    rows = [(1, BASE), (2, BASE), (2, other), (None, third), (None, third), (None, BASE)]
    kept = ngram_join.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, third), (1, BASE), (2, other)]


def reference_ids(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{TOKENIZERS}/{name}").encode(text or "", add_special_tokens=False).ids + [2]


def test_packing_keeps_every_token_and_fills_sequences(docs, empty):
    pieces = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json", capacity=64).toPandas()
    unique = pieces[pieces.doc_id.notna() & (pieces.doc_id != 12)].sort_values(["doc_id", "piece"])
    for doc, own in unique.groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == reference_ids("byte_bpe_50k.json", dict(TEXTS)[doc])
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(empty, f"{TOKENIZERS}/byte_bpe_50k.json").count() == 0


def test_filling_finds_the_fewest_sequences():
    counts = np.bincount([6, 6, 5, 5, 4, 4, 3, 3, 2, 2], minlength=11)  # fills four sequences of 10 exactly
    fillings = packing.fill_sequences(counts, 10)
    assert sum(times for _, times in fillings) == 4
    assert Counter(s for sizes, times in fillings for s in sizes * times) == Counter({6: 2, 5: 2, 4: 2, 3: 2, 2: 2})


def test_empty_texts_share_sequences(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text")
    pieces = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json", capacity=1024).toPandas()
    assert len(pieces) == 5000 and not pieces.duplicated(["sequence_id", "offset"]).any()
    assert pieces.sequence_id.nunique() == 5 and pieces.offset.max() < 1024


def test_token_files_give_back_all_ids(spark, docs, tmp_path, empty):
    token_files.write_token_files(docs, f"{tmp_path}/ids", f"{TOKENIZERS}/word_bpe_49k.json")
    found = token_files.read_token_files(spark, f"{tmp_path}/ids").toPandas().sort_values("start")
    assert found.doc_id.fillna(0).is_monotonic_increasing
    assert (found.start == found.n_tokens.cumsum() - found.n_tokens).all() and len(found) == len(TEXTS)
    for row in found[found.doc_id.notna()].itertuples():
        assert zlib.crc32(np.array(reference_ids("word_bpe_49k.json", dict(TEXTS)[row.doc_id]), "<u4").tobytes()) == zlib.crc32(row.ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", f"{TOKENIZERS}/word_bpe_49k.json")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_planes_round_trip():
    ids = np.arange(150_000, dtype="<u4") * 7919
    assert token_files.from_planes(token_files.to_planes(ids.tobytes())) == ids.tobytes()


def test_benchmark_items_inside_long_documents(spark):
    item, scattered = " ".join(f"q{i}" for i in range(40)), " ".join(f"z{i * 7 % 40}" for i in range(40))
    rows = [(1, f"{BASE} {item} {BASE}"), (2, BASE), (3, None), (4, item.upper()), (5, f"{BASE} q1 q2 q3 q4 q5 {BASE}"), (6, "tiny one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, scattered), (9, None), (10, "tiny one"), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 7), (4, 7), (6, 10)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark_items(docs, items).collect()) == [2, 3, 5]
    assert decontamination.benchmark_leaks(docs, items.filter("false")).count() == 0


def test_token_counts_are_those_of_the_best_segmentation():
    scores = {"ab": -1.0, "a": -1.5, "b": -1.5, "abc": -4.0, "c": -2.0, "bc": -1.2}
    trie = token_counts.TokenTrie(scores)

    def best(word):
        options = [(0.0, 0)] if not word else []
        for i in range(1, len(word) + 1):
            if word[:i] in scores:
                score, n = best(word[i:])
                options.append((score + scores[word[:i]], n + 1))
        return max(options)

    assert all(trie[w] == best(w)[1] for w in ("a", "ab", "abc", "abcab", "cabbc", "bcbcbc"))
    assert trie["é"] == 2  # bytes of a letter that no piece has


def test_shards_fit_and_no_prefix_contains_another(spark, docs, tmp_path, empty):
    many = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 50 AS INT)) AS text", "1 AS shard")
    sharding.write_shards(many, f"{tmp_path}/many", limit=4000)
    found = sharding.read_shards(many, f"{tmp_path}/many").selectExpr("row.*", "shard AS s").toPandas()
    assert sorted(found.doc_id) == list(range(3000))
    assert (found.text.str.len() + 16).groupby(found.s).sum().max() <= 4000
    names = sorted(found.s.unique())
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    sharding.write_shards(docs, f"{tmp_path}/odd", limit=1000)
    assert sharding.read_shards(docs, f"{tmp_path}/odd").count() == len(TEXTS)
    sharding.write_shards(empty, f"{tmp_path}/none")


def test_quality_counts(spark, docs, empty):
    rows = {r.doc_id: r for r in quality.quality_report(docs.filter("doc_id != 12")).collect()}
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].base_failed) == (120, 0, False)
    assert rows[5].n_words == 0 and rows[5].base_failed and not rows[5].kept
    text = "a b c d e f a b c d e x\nsame line\n\nsame line\n#$"
    found = quality.quality_report(spark.createDataFrame([(1, text, None)], "doc_id long, text string, lang string")).first()
    assert (found.n_words, found.n_repeat_words, found.n_dup_lines, found.n_symbols) == (17, 10, 1, 2)
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.good_documents(empty).count() == 0


def test_license_phrases_and_notices(spark, empty):
    texts = ["Under the MIT License, or under the mit-license.", "This work is licensed under the GNU General Public License, version 3.", "CC BY", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.license_mentions(docs).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 0, 5, "mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].labels) == (0, None, "gpl-3")
    assert (rows[2].labels, rows[3].n_words, rows[3].labels) == ("", 0, "")
    assert licenses.license_mentions(empty).count() == 0


def test_toxicity_tolerates_inserted_characters():
    # Made-up documents; the stand-in for an insult is a nonsense word.
    rng = np.random.default_rng(1)
    plain = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(600)]
    bags = [[*rng.choice(plain, 30), *(["zwackel"] if i % 4 == 0 else [])] for i in range(200)]
    model = toxicity.train(bags, [int(i % 4 == 0) for i in range(200)])
    score = lambda words: float(model.scores(model.values(words).max()))
    assert min(score(["zwackel"]), score(["zwa-ckel"]), score(["zwackeln"])) >= 0.5
    assert np.mean([score([w]) >= 0.5 for w in plain]) < 0.01
    assert toxicity.train([["fine"]], [0]).scores(np.array([-1.0]))[0] < 0.5
