"""Near copies found by circulant MinHash and confirmed on whole shingle sets.

Two permutations make the whole signature. The first scatters shingles around a circle of places, the
second gives every place a value, and coordinate ``k`` of a text is the smallest value its shingles meet
after the circle is turned by ``k`` places. The coordinates that one shingle meets therefore lie side by
side, and a signature costs one short read per shingle.

Coordinates are compared in bands. Texts that agree on a band are candidates, and candidates that hang
together form a cluster. Within a cluster the exact similarity decides:

1. A random block of the cluster's texts leads: each is compared with all others. Clusters of up to a
   block are finished then, and a large group of near copies has mostly grown together.
2. In larger clusters a pair that is still apart holds at least one text outside the largest class. Those
   texts lead next, so every pair of the cluster is either compared or already in one class.

Copies of one set are compared as one text. A pair that reaches the threshold agrees on no band, and is
missed, with a probability of ``(1 - percent^rows)^bands``: 4e-7 at 85 % and 5e-5 at 80 % for the defaults.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.groups import sorted_groups
from tickwise.llm.shingles import mix, row_hashes
from tickwise.llm.storage import written
from tickwise.llm.worker import kept_in_worker

ROWS = 5  # coordinates per band
BANDS = 25
CIRCLE_BITS = 20  # places on the circle; texts with as many shingles look alike and are told apart later
BLOCK_DOCS = 1024  # texts of a cluster that are compared in one go, at most about
BLOCK_SHINGLES = 1_000_000
_STEP = 4096  # shingles whose coordinates are read together
_FIRST = np.uint64(0xA0761D6478BD642F)


def _turned_circle(coordinates: int) -> np.ndarray:
    """Row ``i`` holds the values that a shingle at place ``i`` meets over all turns.

    Rows overlap in memory, each one place after the last, so the table is no larger than the circle.
    """
    values = np.random.default_rng(20).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    around = np.concatenate([values, values[:coordinates]])
    return np.ndarray(1 << CIRCLE_BITS, f"V{4 * coordinates}", around, strides=(4,))


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The MinHash coordinates of a set of 64-bit shingle hashes, which must not be empty."""
    circle = kept_in_worker(("circle", coordinates), lambda: _turned_circle(coordinates))
    places = (mix(shingles ^ _FIRST) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = np.full(coordinates, 2**32 - 1, np.uint32)
    for i in range(0, len(places), _STEP):
        met = circle[places[i : i + _STEP]].view(np.uint32).reshape(-1, coordinates)
        np.minimum(least, met.min(0), out=least)
    return least


def _signatures(width: int, rows: int, bands: int):
    """Per text: size and 128-bit digest of its shingle set, and one number per band."""
    salts = mix(np.arange(1, rows * bands + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found = [], [], []
            for hashes in row_hashes(batch.column(1), width):
                shingles = np.unique(hashes)
                sizes.append(len(shingles))
                if len(shingles):
                    digests.append(np.array([shingles.sum(), mix(shingles ^ salts[0, 0]).sum()]).tobytes())
                    values = signature(shingles, rows * bands).reshape(bands, rows).astype(np.uint64)
                    found.append(mix((mix(values + salts) * salts).sum(axis=1)).view(np.int64))
                else:
                    digests.append(None)
                    found.append(np.zeros(0, np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])])
            flat = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["doc", "n", "digest", "bands"],
            )

    return run


def linked_classes(sets: list[np.ndarray], leads: np.ndarray, percent: int) -> np.ndarray:
    """A label per set, equal for those connected over pairs that reach ``percent`` and hold a leading set.

    Sets hold distinct shingles. Pairs that are connected already are not compared again.
    """
    size = np.array([len(x) for x in sets])
    start = np.cumsum(size) - size
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    own, label = np.zeros(shingles.max(initial=0) + 1, bool), np.arange(len(sets))
    for x in np.flatnonzero(leads):
        apart = (label != label[x]) & (100 * np.minimum(size, size[x]) >= percent * np.maximum(size, size[x]))
        others = np.flatnonzero(apart)
        if not len(others):
            continue
        mine = shingles[start[x] : start[x] + size[x]]
        own[mine] = True
        before = np.cumsum(size[others]) - size[others]
        at = np.repeat(start[others] - before, size[others]) + np.arange(size[others].sum())
        shared = np.add.reduceat(own[shingles[at]], before, dtype=np.int64)
        own[mine] = False
        similar = others[100 * shared >= percent * (size[x] + size[others] - shared)]
        label[np.isin(label, label[similar])] = label[x]
    return label


def _links(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in sorted_groups(frames, ["cluster", "lead", "block"]):
            doc, sets = cell["doc"].to_numpy(), [np.frombuffer(x, np.uint64) for x in cell["shingles"]]
            label = linked_classes(sets, cell["leads"].to_numpy(), percent)
            least = pd.Series(doc).groupby(label).transform("min").to_numpy()
            yield pd.DataFrame({"a": doc[doc != least], "b": least[doc != least]})

    return run


def _compare(cells: DataFrame, percent: int, name: str) -> DataFrame:
    """Links within each cell ``(cluster, lead, block)`` between its leading texts and all its texts."""
    dealt = cells.repartition("cluster", "lead", "block").sortWithinPartitions("cluster", "lead", "block")
    return written(dealt.mapInPandas(_links(percent), "a long, b long"), name)


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([np.unique(x).tobytes() for x in row_hashes(batch.column("text"), width)], pa.binary())
            kept = [batch.column(x) for x in ("doc", "cluster", "blocks", "block")]
            yield pa.RecordBatch.from_arrays([*kept, sets], ["doc", "cluster", "blocks", "block", "shingles"])

    return run


def _blocks(docs: str, shingles: str, block_docs: int):
    return F.greatest(F.ceil(F.col(docs) / block_docs), F.ceil(F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _exact_links(texts: DataFrame, members: DataFrame, width: int, percent: int, block_docs: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the similar texts of each cluster.

    ``members`` has ``doc, n, cluster``.
    """
    clusters = members.groupBy("cluster").agg(F.count("*").alias("docs"), F.sum("n").alias("total"))
    clusters = clusters.select("cluster", _blocks("docs", "total", block_docs).alias("blocks"))
    dealt = written(
        members.join(clusters, "cluster").withColumn("block", F.expr("CAST(pmod(xxhash64(doc), blocks) AS INT)")), "minhash-members"
    )
    sets = written(
        texts.join(dealt.withColumnRenamed("doc", "member"), F.col("doc") == F.col("member"))
        .select("doc", "cluster", "blocks", "block", "text")
        .mapInArrow(_shingle_sets(width), "doc long, cluster long, blocks int, block int, shingles binary"),
        "minhash-sets",
    )
    leads = F.col("block") == 0
    everywhere = F.when(leads, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = _compare(
        sets.select("doc", "cluster", F.lit(0).alias("lead"), leads.alias("leads"), "shingles", F.explode(everywhere).alias("block")),
        percent, "minhash-first-links",
    )
    large = dealt.filter("blocks > 1")
    if large.isEmpty():
        return first

    found = connected_components(first)
    classes = written(
        large.join(found, F.col("doc") == F.col("node"), "left").select("doc", "n", "cluster", F.coalesce("component", "doc").alias("class")),
        "minhash-classes",
    )
    largest = classes.groupBy("cluster", "class").count().groupBy("cluster").agg(F.max_by("class", F.struct("count", "class")).alias("largest"))
    outside = classes.join(largest, "cluster").filter("class <> largest")
    groups = outside.groupBy("cluster").agg(F.count("*").alias("docs"), F.sum("n").alias("total"))
    groups = groups.select("cluster", _blocks("docs", "total", block_docs).alias("leads"))
    leading = (
        outside.join(groups, "cluster")
        .join(sets.filter("block > 0").select("doc", "blocks", "shingles"), "doc")
        .select(
            "doc", "cluster", F.expr("CAST(pmod(xxhash64(doc, 1), leads) AS INT)").alias("lead"), F.lit(True).alias("leads"), "shingles",
            F.explode(F.expr("sequence(1, blocks - 1)")).alias("block"),
        )
    )
    following = (
        sets.filter("block > 0")
        .join(groups, "cluster")
        .select("doc", "cluster", F.explode(F.expr("sequence(0, leads - 1)")).alias("lead"), F.lit(False).alias("leads"), "shingles", "block")
    )
    return first.unionByName(_compare(leading.unionByName(following), percent, "minhash-second-links"))


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80,
    rows: int = ROWS, bands: int = BANDS, block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts link when their sets of distinct word shingles reach ``percent`` of Jaccard similarity;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the row that carries it.
    Null texts and texts without words have no shingles, link with nothing and are kept. Rows without an
    id have no component and are kept. Rows that repeat an id are kept or dropped together.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    signed = written(
        texts.mapInArrow(_signatures(width, rows, bands), "doc long, n long, digest binary, bands array<long>"), "minhash-signatures"
    )
    usable = signed.filter("n > 0 AND doc IS NOT NULL")
    same = usable.groupBy("n", "digest").agg(F.min("doc").alias("rep"))
    reps = usable.join(same.withColumnRenamed("rep", "doc"), ["n", "digest", "doc"], "left_semi")

    banded = reps.select("doc", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first <> last")
    candidates = connected_components(banded.join(shared, "band").select(F.col("doc").alias("a"), F.col("first").alias("b")))
    members = reps.select("doc", "n").distinct().join(candidates, F.col("doc") == F.col("node"))
    links = _exact_links(texts, members.select("doc", "n", F.col("component").alias("cluster")), width, percent, block_docs)

    classes = same.join(connected_components(links), F.col("rep") == F.col("node"), "left").select(
        F.col("n").alias("size"), F.col("digest").alias("set"), F.coalesce("component", "rep").alias("component_id")
    )
    linked = usable.join(classes, (F.col("n") == F.col("size")) & (F.col("digest") == F.col("set"))).select("doc", "n", "component_id")
    alone = signed.filter("n = 0 OR doc IS NULL").select("doc", "n", F.col("doc").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among ``documents``: at least 85 % of their 5-word shingles shared."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
