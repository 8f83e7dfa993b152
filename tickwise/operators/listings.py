"""Exchange listings -> symbol directory -> request chunks -> quote-service requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.indexing import with_index

DIRECTORY_COLUMNS = ["file", "line_no", "symbol", "name"]
CHUNK_SIZE = 8

# Request template placeholders, replaced literally.
PREDICATE_PLACEHOLDER = "{predicate}"
START_PLACEHOLDER = "{start}"
END_PLACEHOLDER = "{end}"
DEFAULT_URL_TEMPLATE = "q?w=({predicate})&s={start}&e={end}"

# One symbol term of the request predicate, percent-encoded: symbol = "AAA",
# and the separator between terms: " or ".
SYMBOL_TERM_PREFIX = "symbol%20%3D%20%22"
SYMBOL_TERM_SUFFIX = "%22"
TERM_SEPARATOR = "%20or%20"

DEFAULT_BACKFILL_START = dt.date(2014, 1, 1)
DEFAULT_BACKFILL_END = dt.date(2023, 12, 31)


def listing_symbols(lines: DataFrame) -> DataFrame:
    """Cut each listing line to its symbol and company name.

    Trailing empty fields do not count (``AAA||`` has one field); lines with
    fewer than two fields are dropped. Everything else is kept exactly as
    written, duplicates and header lines included.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"\|+\z", ""), r"\|", -1)
    return lines.select(
        "file", F.col("line_no").cast("bigint").alias("line_no"), fields.alias("f")
    ).filter(F.size("f") >= 2).select("file", "line_no", F.col("f")[0].alias("symbol"), F.col("f")[1].alias("name"))


def alpha_symbols(directory: DataFrame) -> DataFrame:
    """Directory rows whose symbol is non-empty and made only of Unicode letters."""
    return directory.filter(F.col("symbol").rlike(r"\A\p{L}+\z"))


def symbol_chunks(symbols: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Sorted symbols cut into request chunks of ``size`` (the last may be short).

    Symbols are numbered in code-point order by a distributed global index;
    each chunk then gathers at most ``size`` symbols.
    """
    numbered = with_index(symbols.select("symbol"), ["symbol"], "n")
    return (
        numbered.groupBy((F.col("n") - F.col("n") % size).alias("first"))
        .agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
        .select((F.col("first") / size).cast("bigint").alias("chunk_id"), "symbols")
    )


def half_year_ranges(start: dt.date = DEFAULT_BACKFILL_START, end: dt.date = DEFAULT_BACKFILL_END) -> list[tuple[dt.date, dt.date]]:
    """Contiguous, disjoint calendar half-years covering ``start`` .. ``end`` (clipped at both ends)."""
    ranges = []
    year, half = start.year, 0 if start.month <= 6 else 1
    while True:
        lo = dt.date(year, 1 + 6 * half, 1)
        hi = dt.date(year, 6, 30) if half == 0 else dt.date(year, 12, 31)
        if lo > end:
            break
        ranges.append((max(lo, start), min(hi, end)))
        year, half = (year, 1) if half == 0 else (year + 1, 0)
    return ranges


RANGE_SCHEMA = T.StructType([T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])


def backfill_ranges(
    spark: SparkSession, start: dt.date = DEFAULT_BACKFILL_START, end: dt.date = DEFAULT_BACKFILL_END
) -> DataFrame:
    """The backfill's date ranges as a table."""
    return spark.createDataFrame(half_year_ranges(start, end), RANGE_SCHEMA)


def backfill_requests(
    chunks: DataFrame,
    ranges: list[tuple[dt.date, dt.date]] | None = None,
    url_template: str = DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """One request per chunk and date range, with the symbol predicate encoded in the URL.

    The ranges are a short list fixed by the job's parameters; each chunk row
    fans out to them with ``explode`` (no join).
    """
    ranges = ranges if ranges is not None else half_year_ranges()
    range_array = F.array(*[F.struct(F.lit(lo).alias("start_date"), F.lit(hi).alias("end_date")) for lo, hi in ranges])
    expanded = chunks.select("chunk_id", "symbols", F.explode(range_array).alias("r")).select("chunk_id", "r.start_date", "r.end_date", "symbols")
    return expanded.withColumn("url", request_url(url_template))


def request_url(url_template: str = DEFAULT_URL_TEMPLATE) -> Column:
    """The quote-service address for the row's ``symbols``, ``start_date`` and ``end_date``."""
    predicate = F.array_join(
        F.transform("symbols", lambda s: F.concat(F.lit(SYMBOL_TERM_PREFIX), s, F.lit(SYMBOL_TERM_SUFFIX))),
        TERM_SEPARATOR,
    )
    url = F.replace(F.lit(url_template), F.lit(START_PLACEHOLDER), F.date_format("start_date", "yyyy-MM-dd"))
    url = F.replace(url, F.lit(END_PLACEHOLDER), F.date_format("end_date", "yyyy-MM-dd"))
    return F.replace(url, F.lit(PREDICATE_PLACEHOLDER), predicate)
