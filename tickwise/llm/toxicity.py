"""Toxicity of documents, by a support vector machine on a subsequence string kernel.

The kernel compares two words by the triples of letters they share in the same order, where letters in
between only lower the weight; an insult with inserted, doubled or swapped endings stays close to the
plain one. The machine is trained on words: labels tell which documents hold an insult, not which word it
is, so the likeliest word of every toxic document is its example, chosen anew after each fit. Nyström
landmarks give the kernel a small feature map, and the trained machine folds into one weight per triple.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import keep_rows

TRAINING_DOCUMENTS = 1500  # labelled documents of either label that the machine is fitted on, at most
LANDMARKS = 96
GAP_DECAY = 0.75  # weight of a triple for each letter skipped inside it
SPAN = 7  # letters that a triple may stretch over
_LETTERS = 97  # letters are told apart modulo this prime; the next number stands for no letter
_WINDOW = 24  # longer words are seen through overlapping windows
_OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
_EDGES = ".,;:!?\"'()[]{}<>*-_"
_SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words as white space separates them, and each run of single letters as a word too."""
    text = text.lower()
    return text.split() + [x.replace(" ", "") for x in _SPACED.findall(text)]


def _windows(word: str) -> list[str]:
    return [word[i : i + _WINDOW] for i in range(0, max(1, len(word) - SPAN), _WINDOW - SPAN)]


def _codes(words: list[str], width: int) -> np.ndarray:
    points = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "replace"), np.uint32)
    return np.where(points == 0, _LETTERS, points % _LETTERS).astype(np.int32).reshape(-1, width)


def _triples(codes: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Weight and triple numbers for each way to place a triple's letters."""
    base, width = _LETTERS + 1, codes.shape[1]
    for a, b in _OFFSETS:
        if b < width:
            yield GAP_DECAY ** (b - 2), (codes[:, : width - b] * base + codes[:, a : width - b + a]) * base + codes[:, b:]


def _norms(words: list[str]) -> np.ndarray:
    lengths = np.array([len(w) for w in words])
    return np.sqrt(sum(GAP_DECAY ** (2 * b - 4) * np.maximum(lengths - b, 0) for _, b in _OFFSETS)) + 1e-9


def _kernel_sums(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The kernel between each word and the weighted words that ``weights`` sums up by triple."""
    out = np.zeros(len(words))
    lengths = np.array([len(w) for w in words])
    for low, width in ((3, 8), (9, 12), (13, 16), (17, _WINDOW)):
        for own in np.array_split(np.flatnonzero((lengths >= low) & (lengths <= width)), max(1, len(words) // 20_000)):
            if len(own):
                codes = _codes([words[i] for i in own], width)
                out[own] = sum(w * weights[t].sum(1) for w, t in _triples(codes))
    return out / _norms(words)


def _as_weights(words: list[str], factors: np.ndarray) -> np.ndarray:
    weights = np.zeros((_LETTERS + 1) ** 3)
    codes = _codes(words, _WINDOW)
    for w, t in _triples(codes):
        np.add.at(weights, t, (w * factors / _norms(words))[:, None])
    grid = weights.reshape([_LETTERS + 1] * 3)
    grid[_LETTERS], grid[:, _LETTERS], grid[:, :, _LETTERS] = 0, 0, 0
    return weights


@dataclass
class ToxicityModel:
    """Decision value of a word: kernel sum plus ``bias``; of a document: that of its worst word."""

    weights: np.ndarray
    bias: float
    threshold: float
    slope: float

    def values(self, words: list[str]) -> np.ndarray:
        parts = [_windows(w.strip(_EDGES)) for w in words]
        flat = [p for ps in parts for p in ps]
        if not flat:
            return np.zeros(0)
        found = _kernel_sums(flat, self.weights) + self.bias
        return np.maximum.reduceat(found, np.cumsum([0, *map(len, parts)])[:-1])

    def scores(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * (values - self.threshold), -500, 500)))


def _fit(features: np.ndarray, label: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, both labels weighing the same; Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weight = np.where(label > 0, 1 / max(1, (label > 0).sum()), 1 / max(1, (label < 0).sum())) * cost * 100
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = label * (x @ w) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ label[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _first_guess(bags: list[list[str]], toxic: np.ndarray) -> list[str]:
    """The word of each toxic document with the four letters most typical of toxic documents."""
    counts = (Counter(), Counter())
    for words, label in zip(bags, toxic):
        counts[int(label)].update({w[i : i + 4] for w in words for i in range(len(w) - 3)})
    clean, bad = counts
    n_bad, n_clean = toxic.sum() + 1, (~toxic).sum() + 1
    odds = {g: np.log((n + 0.5) / n_bad) - np.log((clean[g] + 0.5) / n_clean) + 0.1 * np.log(n) for g, n in bad.items()}
    typical = lambda w: max((odds[w[i : i + 4]] for i in range(len(w) - 3)), default=-99.0)
    return [max(words, key=typical) for words, label in zip(bags, toxic) if label and words]


def train(bags: list[list[str]], toxic: list[int], rounds: int = 4) -> ToxicityModel:
    """Fit the machine on documents given as their distinct words.

    Without a toxic or without a clean document nothing can be learnt, and every score is 0.
    """
    label = np.array(toxic, bool)
    bags = [sorted({p for w in words for p in _windows(w.strip(_EDGES)) if len(p) > 2}) for words in bags]
    if not any(words for words, bad in zip(bags, label) if bad) or label.all():
        return ToxicityModel(np.zeros((_LETTERS + 1) ** 3), 0.0, 1e9, 1.0)
    clean = sorted({w for words, bad in zip(bags, label) if not bad for w in words})
    every = sorted({w for words in bags for w in words})
    place = {w: i for i, w in enumerate(every)}
    rng = np.random.default_rng(0)
    witnesses = _first_guess(bags, label)
    hard: list[str] = []
    for _ in range(rounds):
        bad_words = [w for w, _ in Counter(witnesses).most_common(LANDMARKS * 2 // 3)]
        others = [clean[i] for i in rng.choice(len(clean), min(len(clean), 4000), replace=False)] + hard if clean else []
        landmarks = list(dict.fromkeys(bad_words + hard[: LANDMARKS // 6] + others))[:LANDMARKS]
        examples = witnesses + others
        kernel = np.array([_kernel_sums(landmarks + examples, _as_weights([z], np.ones(1))) for z in landmarks])
        gram = kernel[:, : len(landmarks)]
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        near = kernel[:, len(landmarks) :].T @ root
        w = _fit(near, np.r_[np.ones(len(witnesses)), -np.ones(len(others))])
        weights, bias = _as_weights(landmarks, root @ w[:-1]), float(w[-1])
        found = _kernel_sums(every, weights) + bias
        witnesses = [max(words, key=lambda x: found[place[x]]) for words, bad in zip(bags, label) if bad and words]
        at = np.array([place[x] for x in clean], int)
        hard = [clean[i] for i in np.argsort(-found[at])[:1500]]
    worst = np.array([max((found[place[x]] for x in words), default=bias) for words in bags])
    order = np.sort(worst)
    cuts = (order[1:] + order[:-1]) / 2
    good, bad = np.sort(worst[~label]), np.sort(worst[label])
    wrong = (len(good) - np.searchsorted(good, cuts)) / len(good) + np.searchsorted(bad, cuts) / len(bad)
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    threshold = float(0.7 * cuts[best[0]] + 0.3 * cuts[best[-1]])  # nearer to clean texts: disguised insults score lower
    return ToxicityModel(weights.astype(np.float32), bias, threshold, 4.0)


def train_on(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on up to ``limit`` documents of either label, those with the lowest hashed ids.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are ignored, and a document labelled both
    ways counts as toxic.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.filter("toxic = 1").orderBy(order).limit(limit).unionByName(known.filter("toxic = 0").orderBy(order).limit(limit))
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text")).join(F.broadcast(chosen), F.col("doc") == F.col("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(words_of(x or ""))) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["doc", "toxic", "words"])

    rows = texts.select("doc", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(run, "doc long, toxic int, words array<string>").collect()
    rows.sort(key=lambda r: r["doc"])
    return train([r["words"] for r in rows], [r["toxic"] for r in rows])


def text_scorer(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores that evaluates each distinct word once."""

    class Known(dict):
        def __missing__(self, word: str) -> float:
            new.append((row, word))
            return -np.inf

    known, new, row = Known(), [], 0

    def run(texts: pa.Array) -> np.ndarray:
        nonlocal row
        worst = np.full(len(texts), -np.inf)

        def settle() -> None:
            words = list({w for _, w in new})
            known.update(zip(words, model.values(words).tolist()))
            for i, word in new:
                worst[i] = max(worst[i], known[word])
            new.clear()
            if len(known) > 1_000_000:
                known.clear()

        for row, text in enumerate(texts):
            worst[row] = max(map(known.__getitem__, words_of(text.as_py() or "")), default=-np.inf)
            if len(new) > 100_000:
                settle()
        settle()
        return model.scores(np.maximum(worst, -1e9))

    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; null and empty texts score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = text_scorer(model)
        for batch in batches:
            found = score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""

    def judge() -> Callable[[pa.Array], list[bool]]:
        score = text_scorer(model)
        return lambda texts: (score(texts) < 0.5).tolist()

    return keep_rows(docs, text_column, judge)


def _held_out(id_column: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_with_held_out(spark, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` but for the fifth that is held out to measure it."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scores = toxicity_scores(docs, train_on(docs, labels.filter(~_held_out())))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")
