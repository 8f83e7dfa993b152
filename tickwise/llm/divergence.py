"""How the wording of each source differs from the other sources of its language.

Words are counted where the texts lie. From then on a term is only a 64-bit digest: counts are shuffled,
added up and compared under digests. The smallest and the largest string behind every digest show where two
terms share one; such digests are split by their text. Text is joined back to the few terms that are
reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import written

LEAST_DOCUMENTS = 3  # of a language that a term must be in to be kept
TOP_TERMS = 200
_PIECE = 8 << 20  # bytes of text whose words are counted together
_HELD = 1_000_000  # rows of counts that a task adds up before it passes them on
_PAIRS = 1_000_000  # pairs of sources compared at a time
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True  # ASCII letters, and every byte of other characters
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased terms of consecutive texts, and the number of the text each is in."""
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    first[starts] = inside[starts]  # texts lie next to each other
    at = np.flatnonzero(first)
    ends = np.concatenate([np.flatnonzero(first[inside]), [np.count_nonzero(inside)]]).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]]))
    return terms, np.searchsorted(bounds, at, "right") - 1


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(first text, end text, first byte, end byte)``: whole texts, or parts of a long one cut between words."""
    row, last = 0, len(bounds) - 1
    while row < last:
        end = max(int(np.searchsorted(bounds, bounds[row] + _PIECE, "right")) - 1, row + 1)
        start, stop = int(bounds[row]), int(bounds[end])
        while stop - start > _PIECE:
            gaps = np.flatnonzero(~_LETTER[data[start + 1 : start + _PIECE]])
            if not len(gaps):
                break  # one word without end
            cut = start + 1 + int(gaps[-1])
            yield row, end, start, cut
            start = cut
        yield row, end, start, stop
        row = end


def _added(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns([*keys, "n", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per (lang, source, term); a null term for every document keeps its group."""
    held: list[pa.Table] = []
    keys = ["lang", "source", "term"]
    for batch in batches:
        lang, source = batch.column(1), batch.column(2)
        texts = batch.column(0).cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        ones = pa.array(np.ones(len(texts), np.int64))
        held.append(_added([pa.table([lang, source, pa.nulls(len(texts), pa.string()), ones, ones], schema=_COUNTS)], keys))
        long_text: list[pa.Table] = []
        for row, end, start, stop in _pieces(data, bounds):
            terms, text = _terms(data[start:stop], np.clip(bounds[row : end + 1] - start, 0, stop - start))
            coded = terms.dictionary_encode()
            size = max(len(coded.dictionary), 1)
            both, n = np.unique(text * size + coded.indices.to_numpy(), return_counts=True)
            rows = pa.array(row + both // size)
            term = coded.dictionary.cast(pa.string()).take(pa.array(both % size))
            found = pa.table([lang.take(rows), source.take(rows), term, pa.array(n), pa.array(np.ones(len(n), np.int64))], schema=_COUNTS)
            if end == row + 1:  # a long text comes in parts, but is one document
                long_text.append(found)
                if stop < bounds[end]:
                    continue
                found = _added(long_text, keys)
                found = found.set_column(4, "docs", pa.array(np.ones(len(found), np.int64)))
                long_text = []
            held.append(found)
            if sum(map(len, held)) > _HELD:
                held = [_added(held, keys)]
                if len(held[0]) > _HELD // 2:
                    yield from held[0].cast(_COUNTS).to_batches()
                    held = []
    if held:
        yield from _added(held, keys).cast(_COUNTS).to_batches()


def share(count: str, total: str) -> str:
    """SQL for ``1 + floor(10^9 * count / total)`` where ``count <= total``.

    Divides three digits at a time, so that no product leaves 64 bits.
    """
    rest, digits = count, []
    for _ in range(3):
        digits.append(f"({rest}) * 1000 DIV ({total})")
        rest = f"({rest}) * 1000 % ({total})"
    return f"(1 + ({digits[0]}) * 1000000 + ({digits[1]}) * 1000 + {digits[2]})"


def excess(p: str, q: str) -> str:
    """SQL for the squared difference of two shares, relative to the second and rounded down."""
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def pair_sums(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """What terms used by two groups add to the divergence of each such pair.

    ``rows`` has ``term, grp, p, none``, sorted by term: the share of the term in the group, and the share
    of a term that the group lacks. Elsewhere every term of a group is set against ``none`` of the others,
    and every term of the language ``none`` against ``none``; for a shared term that is taken back here.
    """

    def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    term, group, share, none = (rows[c].to_numpy() for c in ("term", "grp", "p", "none"))
    first = np.searchsorted(term, term, "left")
    users = np.searchsorted(term, term, "right") - first
    pairs_before = np.cumsum(users) - users
    start = 0
    while start < len(rows):
        end = max(int(np.searchsorted(pairs_before, pairs_before[start] + _PAIRS)), start + 1)
        one = np.repeat(np.arange(start, end), users[start:end])
        other = first[one] + np.arange(len(one)) - (pairs_before[one] - pairs_before[start])
        one, other = one[one != other], other[one != other]
        p, q, p0, q0 = share[one], share[other], none[one], none[other]
        value = excess(p, q) - excess(p, q0) - excess(p0, q) + excess(p0, q0)
        yield pd.DataFrame({"a": group[one], "b": group[other], "value": value}).groupby(["a", "b"], as_index=False).sum()
        start = end


def _shared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame])
        whole = int(np.searchsorted(frame["term"].to_numpy(), frame["term"].iat[-1])) if len(frame) else 0
        yield from pair_sums(frame.iloc[:whole])
        rest = frame.iloc[whole:]  # the last term may go on in the next frame
    if rest is not None:
        yield from pair_sums(rest)


def _kept_terms(counts: DataFrame, names: DataFrame, groups: DataFrame) -> DataFrame:
    """``(term, lang, digest, split, n, uses)`` of the terms in enough documents; ``uses`` has their count by group."""
    clashes = written(names.filter("first <> last").select("digest", F.lit(True).alias("clash")), "clashing-digests")
    return (
        counts.filter("term IS NOT NULL")
        .join(clashes, "digest", "left")
        .join(groups, ["lang", "source"])
        .groupBy("lang", "digest", F.when(F.col("clash"), F.col("term")).alias("split"), "grp")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "digest", "split")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("grp", "n")).alias("uses"))
        .filter(F.col("docs") >= LEAST_DOCUMENTS)
        .select(F.monotonically_increasing_id().alias("term"), "lang", "digest", "split", "n", "uses")
    )


def source_divergence(docs: DataFrame, digest_bits: int = 64, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: which sources and which terms set a source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty. Terms are runs of letters, with
    every character outside ASCII as a letter and A-Z lower-cased. A language keeps the terms that at
    least three of its documents use. The share of a term is its count plus one in ``10^9`` of the counts
    plus one of all kept terms, and the divergence of a share ``p`` from ``q`` is ``(p - q)^2 / q``, rounded
    down like all divisions here.

    Part ``pair`` has every other source of the language with the sum over all terms. Part ``term`` has up
    to ``top`` terms that the source uses more than its language does. Ranks go by falling value, then by
    item. Sources without a term are compared like the others; where a language keeps no term, all pairs
    are 0 apart. Repeated rows count each time, and an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    counts = written(texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").withColumn("digest", digest), "term-counts")
    names = counts.filter("term IS NOT NULL").groupBy("digest").agg(F.min("term").alias("first"), F.max("term").alias("last"))
    names = written(names, "term-names")
    groups = counts.filter("term IS NULL").select("lang", "source").distinct()
    groups = written(groups.select("lang", "source", F.monotonically_increasing_id().alias("grp")), "term-groups")
    kept = written(_kept_terms(counts, names, groups), "kept-terms")

    used = kept.select("term", "lang", "digest", "split", F.col("n").alias("all_n"), F.inline("uses"))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_total"))
    of_group = used.groupBy("grp").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    none = F.when(F.col("terms") > 0, F.expr(share("1", "nullif(total + terms, 0)")))
    groups = groups.join(of_lang, "lang", "left").join(of_group, "grp", "left").na.fill(0).withColumn("none", none)
    groups = written(groups, "term-group-totals")
    used = used.join(groups.drop("lang"), "grp").withColumn("p", F.expr(share("n + 1", "total + terms")))

    other = groups.select("lang", F.col("grp").alias("other"), F.col("none").alias("other_none"), F.col("own_terms").alias("other_terms"))
    alike = used.groupBy("lang", "grp", "p").count()  # terms with equal shares differ equally from another group's none
    against = alike.join(other, "lang").filter("grp <> other")
    apart = groups.join(other, "lang").filter("grp <> other")
    sums = (
        apart.selectExpr("grp AS a", "other AS b", f"coalesce((terms - own_terms - other_terms) * {excess('none', 'other_none')}, 0) AS value")
        .unionByName(against.selectExpr("grp AS a", "other AS b", f"count * {excess('p', 'other_none')} AS value"))
        .unionByName(against.selectExpr("other AS a", "grp AS b", f"count * {excess('other_none', 'p')} AS value"))
        .unionByName(used.select("term", "grp", "p", "none").repartition("term").sortWithinPartitions("term").mapInPandas(_shared, "a long, b long, value long"))
        .groupBy("a", "b")
        .agg(F.sum("value").alias("value"))
    )
    label = groups.select("grp", "lang", "source")
    items = label.select(F.col("grp").alias("b"), F.col("source").alias("item"))
    pairs = sums.join(label, F.col("a") == F.col("grp")).join(items, "b").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    by_value = Window.partitionBy("grp").orderBy(F.desc("value"))
    ahead = (
        used.withColumn("q", F.expr(share("all_n + 1", "all_total + terms")))
        .filter("p > q")
        .select("grp", "digest", "split", F.expr(excess("p", "q")).alias("value"))
        .withColumn("place", F.rank().over(by_value))  # terms that tie for the last place are told apart by their text
        .filter(F.col("place") <= top)
    )
    terms = (
        written(ahead, "leading-terms")
        .join(names.select("digest", "first"), "digest")
        .join(label, "grp")
        .select("lang", "source", F.lit("term").alias("part"), F.coalesce("split", "first").alias("item"), "value")
    )
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranks).unionByName(terms.withColumn("rank", ranks).filter(F.col("rank") <= top))


def divergence_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sources and terms that set each source of ``documents`` apart."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
