"""Hard negatives against sorting all rows for every anchor, on small made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from tickwise.llm import negatives

SCHEMA = "vec_id long, v array<float>, kind int, anchor long, score long"  # two columns share names with inner ones


def _plain(rows, positives, most, percent):
    usable = [(i, [math.floor(256 * x) for x in v], kind) for i, v, kind, *_ in rows if v is not None and kind is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, label in usable:
        if anchor % 3 == 0:
            scored = sorted((-sum(a * b for a, b in zip(own, v)), i, kind) for i, v, kind in usable if i != anchor)
            for high, positive, _ in [x for x in scored if x[2] == label][:positives]:
                inside = [x for x in scored if x[2] != label and percent * -high <= 100 * -x[0] <= 100 * -high][:most]
                out |= {(anchor, positive, rank, i, -high, -low) for rank, (low, i, _) in enumerate(inside, 1)}
    return out


def test_equals_sorting_everything(spark, monkeypatch):
    chance = random.Random(6)
    vector = lambda: [chance.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(4)]  # few values: many equal scores
    rows = [(i, vector(), chance.randrange(3), 0, 0) for i in range(90)]
    rows += [(90, None, 1, 0, 0), (93, [1.0, None, 1.0, 1.0], 1, 0, 0), (96, [1.0, float("nan"), 1.0, 1.0], 1, 0, 0)]
    rows += [(99, vector(), None, 0, 0), (102, [float("inf")] * 4, 1, 0, 0), (105, [], 1, 0, 0), (108, [1.0], 2, 0, 0), (111, vector(), 7, 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    table = table.unionByName(table.filter("vec_id < 9"))  # repeated rows count once
    monkeypatch.setattr(negatives, "ROW_BLOCK", 20)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 10)
    mine = lambda t: negatives.hard_negatives(negatives.quantised(t, "vec_id", "v", F.col("kind")), F.col("id") % 3 == 0, 4, 3, 70)
    found = [tuple(r) for r in mine(table).collect()]
    assert len(found) > 100 and len(found) == len(set(found)) and set(found) == _plain(rows, 4, 3, 70)
    assert mine(table.filter("false")).count() == 0
