"""Laws of the intraday tick generator (small tick totals so the test stays quick)."""

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables
from tickwise.operators import intraday
from tickwise.plans import bars


def test_expansion_laws(spark):
    root = tables("sf0.001")
    ticks = bars.tick_interleave(spark, root, total_ticks=2000)
    stats = ticks.agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.countDistinct("seq").alias("distinct"), F.min("price").alias("min_price"),
        F.min("volume").alias("min_volume"), F.countDistinct("symbol").alias("symbols"),
    ).collect()[0]
    assert stats["n"] == stats["distinct"] == stats["hi"] + 1 and stats["lo"] == 0
    assert stats["min_price"] > 0 and stats["min_volume"] >= 1
    n = stats["symbols"]
    blocks = ticks.groupBy((F.col("seq") / n).cast("bigint").alias("block")).agg(
        F.countDistinct("symbol").alias("k"), F.min("step").alias("s0"), F.max("step").alias("s1")
    )
    assert blocks.filter((F.col("k") != n) | (F.col("s0") != F.col("s1"))).count() == 0


def test_expansion_is_deterministic_under_repartitioning(spark):
    root = tables("sf0.001")
    a = bars.bar_tick_expansion(spark, root, total_ticks=500)
    b = bars.bar_tick_expansion(spark, root, total_ticks=500)
    assert a.exceptAll(b.repartition(3)).count() == 0 and a.count() == b.count()


def test_normals_are_standard():
    z1, z2 = intraday.normals(91234, "AAA", np.arange(200_000))
    for z in (z1, z2):
        assert abs(z.mean()) < 0.02 and abs(z.std() - 1) < 0.02
    assert abs(np.corrcoef(z1, z2)[0, 1]) < 0.02


def test_positions_are_a_permutation():
    steps = np.arange(500)
    positions = np.stack([intraday.permuted_positions(7, 13, i, steps) for i in range(13)])
    assert all(sorted(positions[:, k]) == list(range(13)) for k in range(500))
