"""Exact similarity self-join of documents on their word n-grams, returned as classes.

Two documents link when the Jaccard similarity of their sets of distinct word n-grams reaches the
threshold. The join takes n-grams rare-first: of a set of ``n``, only the ``n - ceil(t * n) + 1``
rarest can be the first that a linked pair shares, so only those are joined. Among the documents that
share one, length and suffix filters leave those that may be similar, which form small neighbourhoods;
there the positional filter discards more pairs, and each remaining pair is verified once on the full sets.

Copies of the same set are joined as one. Documents that share an n-gram, and neighbourhoods, are compared
block against block beyond a size, so neither a large group of copies nor of near copies needs one task or
all its pairs as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.shingles import row_hashes, shingle_hashes
from tickwise.llm.storage import written

BUCKET_BITS = 20  # n-gram counts are kept for this many bits of the hash: a table of fixed size
_PARTS = 64  # the count table is summed in so many parts
RANGES = 512  # equal ranges of hashes whose n-grams are counted per document, for the suffix filter
BLOCK_NGRAMS = 1_000_000  # n-grams of the documents that are verified together
BLOCK_DOCS = 2048  # documents sharing an n-gram that are filtered together


def bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in all texts (one string column).

    Only the order of n-grams comes from these counts, so buckets may hold several n-grams.
    """
    bits, parts = BUCKET_BITS, _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, hashes, _ in shingle_hashes(batch.column(0), width):
                total += np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        if total.any():
            rows = [x.tobytes() for x in np.split(total, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for part, counts in zip(frame["part"], frame["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    schema = "part int, counts binary"
    sums = texts.mapInArrow(count, schema).repartition("part").mapInPandas(add, schema)
    out = np.zeros((parts, (1 << bits) // parts), np.int64)
    for part, counts in sums.collect():  # 64 rows of a fixed size
        out[part] = np.frombuffer(counts, np.int64)
    return np.minimum(out.ravel(), 2**32 - 1).astype(np.uint32)


def _prefixes(counts: np.ndarray, width: int, percent: int) -> Callable:
    """Per text: set size, a 128-bit signature of the set, counts by hash range, and its rarest n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, spreads, prefixes, ends = [], [], [], [], [0]
            for hashes in row_hashes(batch.column(1), width):
                ngrams = np.unique(hashes)
                n = len(ngrams)
                sizes.append(n)
                signatures.append(
                    np.array([ngrams.sum(), (ngrams * (ngrams >> np.uint64(29) | np.uint64(1))).sum()]).tobytes() if n else None
                )
                spread = np.bincount((ngrams >> np.uint64(55)).astype(np.int64), minlength=RANGES)
                spreads.append(np.minimum(spread, 255).astype(np.uint8).tobytes())
                keep = n - -(-percent * n // 100) + 1 if n else 0
                rarity = counts[(ngrams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                prefixes.append(ngrams[np.lexsort((ngrams, rarity))[:keep]].view(np.int64))
                ends.append(ends[-1] + keep)
            values = pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(spreads, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                ],
                ["doc", "n", "signature", "spread", "prefix"],
            )

    return run


def neighbourhoods(size: np.ndarray, spread: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """A label per document, equal for those connected over pairs that may be similar by size and spread.

    Two sets differ by at least the sum of differences of their counts by range; clipped counts only
    differ less. Documents are ordered by size; those already connected aren't compared again. With two
    sides (a block against another), only pairs across the sides count.
    """
    label, across = np.arange(len(size)), len(np.unique(side)) > 1
    for x in range(1, len(size)):
        y = np.arange(np.searchsorted(100 * size, percent * size[x]), x)
        y = y[(label[y] != label[x]) & ((side[y] != side[x]) | (not across))]
        if len(y):
            most = (size[x] + size[y] - np.abs(spread[y] - spread[x]).sum(1)) // 2
            for other in np.unique(label[y[100 * most >= percent * (size[x] + size[y] - most)]]):
                label[label == other] = label[x]
    return label


def _by_group(keys: list[str], names: list[str], close: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, ...]]) -> Callable:
    """``close`` for each group of rows that arrive sorted by ``keys``; a group may span several frames."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def closed(columns: dict[str, np.ndarray], cuts: list[int]) -> pd.DataFrame:
            found = [close({c: v[i:j] for c, v in columns.items()}) for i, j in zip(cuts, cuts[1:])]
            return pd.DataFrame({name: np.concatenate(x) for name, x in zip(names, zip(*found))}, columns=names)

        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            columns = {c: frame[c].to_numpy() for c in frame}
            new = np.any([columns[k][1:] != columns[k][:-1] for k in keys], axis=0)
            cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
            rest = frame.iloc[cuts[-1] :]  # may go on in the next frame
            if len(cuts) > 1:
                yield closed(columns, cuts)
        if rest is not None and len(rest):
            yield closed({c: rest[c].to_numpy() for c in rest}, [0, len(rest)])

    return run


def _near(percent: int) -> Callable:
    def close(g: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        order = np.argsort(g["n"], kind="stable")
        doc, size = g["doc"][order], g["n"][order]
        spread = np.frombuffer(b"".join(g["spread"][order]), np.uint8).reshape(len(doc), RANGES).astype(np.int16)
        label = neighbourhoods(size, spread, g["block"][order], percent)
        least = np.full(len(doc), np.iinfo(np.int64).max)
        np.minimum.at(least, label, doc)
        linked = doc != least[label]
        return doc[linked], least[label][linked]

    return _by_group(["posting", "low", "high"], ["a", "b"], close)


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Rows of ``doc, blocks`` dealt to ``block``, once for each pair ``low, high`` of blocks that theirs is in."""
    return (
        rows.withColumn("block", F.expr("CAST(pmod(xxhash64(doc), blocks) AS INT)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("blocks", "other")
    )


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start[i] .. start[i] + length[i] - 1`` for each i, one after another."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def block_links(
    sets: list[np.ndarray], ids: np.ndarray, copies: np.ndarray, side: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per document of a block: smallest id it is connected to, and number of documents it links to.

    With two sides (a block against another), only pairs across the sides count.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    ids, copies, side = ids[order], copies[order], side[order]
    across, m = len(np.unique(side)) > 1, len(sets)
    _, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    frequency = np.bincount(token)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    owner = np.repeat(np.arange(m), size)
    tokens = np.sort(rank[token] + owner * len(rank)) - owner * len(rank)  # rare first within each document
    start = np.cumsum(size) - size
    place = np.arange(len(tokens)) - start[owner]
    prefix = size - -(-percent * size // 100) + 1
    inside = np.flatnonzero(place < prefix[owner])
    inside = inside[np.argsort(tokens[inside], kind="stable")]
    holder, position = owner[inside], place[inside]
    first = np.searchsorted(tokens[inside], np.arange(len(rank) + 1))
    spread = np.bincount(owner * 16 + tokens * 16 // len(rank), minlength=16 * m).reshape(m, 16)
    root, links, marked = np.arange(m), np.zeros(m, np.int64), np.zeros(len(rank), bool)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def possible(y: np.ndarray, x: int, overlap: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (size[x] + size[y] - overlap)

    seen = np.full(m, -1)
    for x in range(1, m):
        own = tokens[start[x] : start[x] + size[x]]
        mine = own[: prefix[x]]
        count = first[mine + 1] - first[mine]
        at = _ranges(first[mine], count)
        y, mine_at = holder[at], np.repeat(np.arange(len(mine)), count)
        seen[y[::-1]] = np.arange(len(y))[::-1]  # the first shared n-gram of each pair
        y = np.flatnonzero(seen[:x] >= 0)
        hit = seen[y]
        seen[:] = -1
        near = 100 * size[y] >= percent * size[x]  # length
        if across:
            near &= side[y] != side[x]
        y, hit = y[near], hit[near]
        left = np.minimum(size[x] - mine_at[hit], size[y] - position[at[hit]])
        y = y[possible(y, x, left)]  # position
        y = y[possible(y, x, (size[x] + size[y] - np.abs(spread[y] - spread[x]).sum(1)) // 2)]  # suffix, by ranges of n-grams
        if not len(y):
            continue
        marked[own] = True
        shared = np.add.reduceat(marked[tokens[_ranges(start[y], size[y])]].astype(np.int64), np.cumsum(size[y]) - size[y])
        marked[own] = False
        y = y[possible(y, x, shared)]
        links[x] += copies[y].sum()
        links[y] += copies[x]
        for i in y.tolist():
            root[find(i)] = find(x)
    top = np.array([find(i) for i in range(m)])
    least = np.full(m, np.iinfo(np.int64).max)
    np.minimum.at(least, top, ids)
    back = np.empty(m, np.int64)
    back[order] = np.arange(m)
    return least[top][back], links[back]


def _verified(percent: int) -> Callable:
    def close(g: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        sets = [np.frombuffer(x, np.uint64) for x in g["ngrams"]]
        least, links = block_links(sets, g["doc"], g["copies"], g["block"], percent)
        return g["doc"][links > 0], least[links > 0], links[links > 0]

    return _by_group(["cluster", "low", "high"], ["a", "b", "links"], close)


def _ngram_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([np.unique(x).tobytes() for x in row_hashes(batch.column("text"), width)], pa.binary())
            kept = [batch.column(x) for x in ("doc", "copies", "cluster", "blocks")]
            yield pa.RecordBatch.from_arrays([*kept, sets], ["doc", "copies", "cluster", "blocks", "ngrams"])

    return run


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80,
    block_ngrams: int = BLOCK_NGRAMS, block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's own without any;
    ``n_links`` counts the documents linked directly. Null and empty texts have no n-grams and no
    links. Rows without an id are returned unlinked, with null as component. Rows that repeat an id
    count as copies; if their texts differ, what they link to belongs to one component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    counts = bucket_counts(texts.select("text"), width)
    sets = written(
        texts.mapInArrow(_prefixes(counts, width, percent), "doc long, n long, signature binary, spread binary, prefix array<long>"), "ngram-sets"
    )
    usable = sets.filter("n > 0 AND doc IS NOT NULL")
    same = usable.groupBy("n", "signature").agg(F.min("doc").alias("rep"), F.count("*").alias("copies"))
    reps = same.select(F.col("rep").alias("doc"), "n", "signature")

    together = Window.partitionBy("ngram")  # n-grams with the same documents count once
    postings = (
        usable.join(reps, ["doc", "n", "signature"], "left_semi")
        .select("doc", F.explode("prefix").alias("ngram"))
        .select("doc", F.count("*").over(together).alias("docs"), F.sum(F.shiftrightunsigned(F.xxhash64("doc"), 32)).over(together).alias("sum"))
        .filter("docs > 1")
        .select(F.xxhash64("docs", "sum").alias("posting"), "doc", F.ceil(F.col("docs") / block_docs).cast("int").alias("blocks"))
        .distinct()
    )
    near = (
        _block_pairs(postings.join(usable.select("doc", "n", "spread"), "doc"))
        .repartition("posting", "low", "high")
        .sortWithinPartitions("posting", "low", "high")
        .mapInPandas(_near(percent), "a long, b long")
    )
    members = connected_components(near).join(same, F.col("node") == F.col("rep"))
    members = written(members.select("component", "rep", "n", "copies"), "ngram-members")
    clusters = (
        members.groupBy(F.col("component").alias("cluster"))
        .agg(F.count("*").alias("reps"), F.ceil(F.sum("n") / block_ngrams).cast("int").alias("blocks"))
        .filter("reps > 1")
    )
    members = members.join(clusters, F.col("component") == F.col("cluster")).select("rep", "copies", "cluster", "blocks")
    ngrams = (
        texts.join(members, F.col("doc") == F.col("rep"))
        .select("doc", "copies", "cluster", "blocks", "text")
        .mapInArrow(_ngram_sets(width), "doc long, copies long, cluster long, blocks int, ngrams binary")
    )
    verified = (
        _block_pairs(ngrams)
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
        .mapInPandas(_verified(percent), "a long, b long, links long")
    )
    verified = written(verified, "ngram-links")
    found = connected_components(verified.select("a", "b"))
    links = verified.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (
        same.join(found, F.col("rep") == F.col("node"), "left")
        .join(links, F.col("rep") == F.col("a"), "left")
        .select(
            F.col("n").alias("size"), F.col("signature").alias("set"), F.coalesce("component", "rep").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    linked = usable.join(classes, (F.col("n") == F.col("size")) & (F.col("signature") == F.col("set")))
    alone = sets.filter("n = 0 OR doc IS NULL").select("doc", "n", F.col("doc").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return (
        linked.select("doc", "n", "component_id", "n_links")
        .unionByName(alone)
        .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", "n_links")
    )


def distinct_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row of every class of similar texts, the one with the smallest id, with all columns.

    Rows are told apart by a number of their own, so ids may repeat or be missing; a row without an id
    stays only if no similar one has an id. Texts without words are no copies of each other and all stay.
    """
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))  # no name can clash in there
    numbered = written(numbered, "numbered-documents")
    texts = numbered.select("row", F.col("document")[text_column].alias("text"))
    found = similar_documents(texts, "row", "text", width, percent).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))["row"]
    kept = numbered.select("row", F.col("document")[id_column].alias("id")).join(found, "row").groupBy("component_id").agg(first.alias("row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")


def similar_documents_4_grams(spark, sf_dir: str) -> DataFrame:
    """Classes of ``documents`` that share at least 85 % of their 4-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
