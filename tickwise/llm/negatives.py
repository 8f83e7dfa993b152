"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

All scores between anchors and rows come from blocks: anchors and rows are dealt to blocks of a fixed
size and every pair of blocks meets in one task, where a matrix product scores it. Two passes do so. The
first leaves each anchor's best rows of its own label, its positives. The second knows their scores and
sends on only the best rows of other labels below each of them.

What is left is shuffled by anchor and sorted by descending score and id. One pass over the sorted rows
opens a window at every positive, hands the negatives that follow to the open windows and closes a window
once it is full or the scores have fallen too low. No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import written

STEPS_PER_UNIT = 256  # vector components are rounded down to this many steps before they are multiplied
ANCHOR_BLOCK = 4096  # anchors and rows that meet in one task, about
ROW_BLOCK = 16384
_SLICE = 256  # anchors scored by one matrix product
LARGEST = 1 << 22  # components from here on take a row out, so that scores of up to 4096 components fit 64 bits


def quantised(rows: DataFrame, id_column: str, vector_column: str, label: Column) -> DataFrame:
    """``(id, label, vector)`` of the rows that can be scored, one for each id, with whole-number components."""
    steps = F.transform(vector_column, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / STEPS_PER_UNIT))
    return (
        rows.filter(F.col(id_column).isNotNull() & label.isNotNull() & F.col(vector_column).isNotNull())
        .filter(usable)
        .select(F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"), steps.cast("array<int>").alias("vector"))
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.*")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v  # shorter vectors count as filled up with zeros
    return out


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """``(position of the anchor, its score with every row)``, exact."""
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53:
        a, b = a.astype(np.float64), b.astype(np.float64)  # whole numbers this small are exact, and faster
    for i in range(0, len(a), _SLICE):
        block = (a[i : i + _SLICE] @ b.T).astype(np.int64)
        yield from enumerate(block, i)


def _best(score: np.ndarray, among: np.ndarray, most: int) -> np.ndarray:
    """Those of the positions ``among`` with the highest scores; earlier ones win ties."""
    if len(among) > most:
        own = score[among]
        among = among[own >= np.partition(own, len(own) - most)[len(own) - most]]
    return among[np.argsort(-score[among], kind="stable")][:most]


def _found(anchors: pd.DataFrame, rows: pd.DataFrame, chosen: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    at = np.repeat([i for i, _, _ in chosen], [len(x) for _, x, _ in chosen]).astype(np.int64)
    picked = np.concatenate([np.zeros(0, np.int64), *(x for _, x, _ in chosen)])
    score = np.concatenate([np.zeros(0, np.int64), *(s for _, _, s in chosen)])
    return pd.DataFrame({"anchor": anchors["id"].to_numpy()[at], "score": score, "id": rows["id"].to_numpy()[picked]})


def _positives(most: int) -> Callable:
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(rows):
            return pd.DataFrame({"anchor": [], "score": [], "id": []}, dtype="int64")
        rows = rows.sort_values("id")
        ids, of_label = rows["id"].to_numpy(), rows.reset_index().groupby("label").indices
        chosen = []
        for i, score in _scores(anchors, rows):
            same = of_label.get(anchors["label"].iat[i], np.zeros(0, np.int64))
            best = _best(score, same[ids[same] != anchors["id"].iat[i]], most)
            chosen.append((i, best, score[best]))
        return _found(anchors, rows, chosen)

    return run


def _negatives(most: int, percent: int) -> Callable:
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(rows):
            return pd.DataFrame({"anchor": [], "score": [], "id": []}, dtype="int64")
        rows = rows.sort_values("id")
        label, chosen = rows["label"].to_numpy(), []
        for i, score in _scores(anchors, rows):
            tops = anchors["positives"].iat[i]
            low = -(-percent * int(min(tops)) // 100)
            near = np.flatnonzero((score >= low) & (score <= max(tops)) & (label != anchors["label"].iat[i]))
            windows = [_best(score, near[(score[near] <= top) & (100 * score[near] >= percent * top)], most) for top in set(tops)]
            best = np.unique(np.concatenate(windows))
            chosen.append((i, best, score[best]))
        return _found(anchors, rows, chosen)

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, score: Callable) -> DataFrame:
    """``score`` for every pair of a block of anchors and a block of rows."""
    across, down = -(-n_anchors // ANCHOR_BLOCK), -(-n_rows // ROW_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    mine = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int")
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], mine(across).alias("across"), every(down).alias("down"))
    right = rows.withColumn("down", mine(down)).withColumn("across", every(across))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInPandas(score, "anchor long, score long, id long")


def windows(frames: Iterator[pd.DataFrame], most: int, percent: int) -> Iterator[pd.DataFrame]:
    """Negatives for every positive, from rows sorted by anchor, falling score, positives first, and id."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchor, still_open = None, []
    for frame in frames:
        out = []
        for a, score, is_negative, other in zip(*(frame[c].tolist() for c in ("anchor", "score", "is_negative", "id"))):
            if a != anchor:
                anchor, still_open = a, []
            if not is_negative:
                still_open.append([other, score, 0])
                continue
            still_open = [w for w in still_open if w[2] < most and 100 * score >= percent * w[1]]
            for window in still_open:
                window[2] += 1
                out.append((a, window[0], window[2], other, window[1], score))
        yield pd.DataFrame(out, columns=names)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` come from :func:`quantised`; ``is_anchor`` is a condition on ``id`` and ``label``. A score is
    the inner product of two vectors, and equal scores rank by smaller id. An anchor's positives are its
    best ``positives`` other rows of the same label. For each, the best ``negatives`` rows of other labels
    are returned that score at most like the positive and at least ``percent`` of it. A negative score has
    no such range, so those positives have no negatives. Anchors alone in their label give no rows.
    """
    rows = written(rows, "scored-rows")
    anchors = rows.filter(is_anchor)
    n_anchors, n_rows = anchors.count(), rows.count()

    best = F.expr(f"slice(array_sort(collect_list(struct(-score AS falling, id))), 1, {int(positives)})")
    found = (
        _in_blocks(anchors, rows, n_anchors, n_rows, _positives(positives))
        .groupBy("anchor")  # a few rows from each block
        .agg(best.alias("best"))
        .select("anchor", F.inline("best"))
        .select("anchor", (-F.col("falling")).alias("score"), "id")
    )
    found = written(found, "positives")
    tops = found.groupBy("anchor").agg(F.collect_list("score").alias("positives"))
    known = anchors.join(tops, F.col("id") == F.col("anchor")).drop("anchor")
    near = _in_blocks(known, rows, n_anchors, n_rows, _negatives(negatives, percent))
    return (
        found.withColumn("is_negative", F.lit(False))
        .unionByName(near.withColumn("is_negative", F.lit(True)))
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.desc("score"), "is_negative", "id")
        .mapInPandas(
            lambda frames: windows(frames, negatives, percent),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )


def hard_negatives_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``.

    Every seventh row first takes the next of the ten labels, as mislabelled rows are what mining has to bear.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(quantised(table, "vec_id", "embedding", moved), F.col("id") % 100 == 0)
