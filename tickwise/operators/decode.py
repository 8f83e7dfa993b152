"""Decoding of tick, rule and portfolio lines into typed rows.

Every decoder keeps the raw line's identity (file, line number, arrival time,
micro-batch) and routes undecodable lines to a rejects output instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import parse_decimal, parse_integer

TICK_COLUMNS = ["file", "line_no", "batch_id", "seq", "symbol", "price", "volume"]
RULE_COLUMNS = ["file", "line_no", "batch_id", "alert_id", "email", "symbol", "delay_ms", "op", "field", "threshold"]
LEG_COLUMNS = ["file", "line_no", "batch_id", "portfolio", "leg", "symbol", "quantity"]
REJECT_COLUMNS = ["source", "file", "line_no", "arrived_at", "batch_id", "line"]


def _fields(line: Column, sep: str = ",") -> Column:
    return F.split(line, sep, -1)


def _split_fields(lines: DataFrame, count: int, sep: str = ",") -> DataFrame:
    """Split each line once and expose its first ``count`` fields as ``_f0 .. _f{count-1}``.

    The split and the fields are separate projections so that each is
    computed once per line, however many checks read a field.
    """
    split = lines.withColumn("_fields", _fields(F.col("line"), sep))
    return split.select(
        *lines.columns,
        F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(f"_f{i}") for i in range(count)],
    )


def _as_record(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """Emit the parsed columns as one generated record per row.

    Later filters on the parsed columns (accepted / rejected) then stay above
    the generator instead of being pushed down with the parsing inlined into
    them, so every line is parsed exactly once.
    """
    record = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return df.select(*keep, F.inline(F.array(record)))


def decode_ticks(lines: DataFrame) -> DataFrame:
    """``seq,symbol,price,volume`` -> typed columns plus an ``accepted`` flag.

    Fields past the fourth are ignored; the symbol is kept exactly as written.
    """
    fields = _split_fields(lines, 4)
    decoded = _as_record(
        fields,
        ["file", "line_no", "arrived_at", "batch_id", "line"],
        {
            "seq": parse_integer(F.col("_f0")),
            "symbol": F.col("_f1"),
            "price": parse_decimal(F.col("_f2")),
            "volume": parse_integer(F.col("_f3")),
            "_wide_enough": F.col("_n") >= 4,
        },
    )
    accepted = (
        F.col("_wide_enough") & F.col("seq").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    )
    return decoded.withColumn("accepted", accepted).drop("_wide_enough")


def decode_rules(lines: DataFrame) -> DataFrame:
    """``alert_id,email,symbol,delay_ms,op,field,threshold`` -> typed columns plus ``accepted``.

    Text fields are kept exactly as written; unsupported operators and fields
    are accepted here and simply never match.
    """
    fields = _split_fields(lines, 7)
    decoded = _as_record(
        fields,
        ["file", "line_no", "arrived_at", "batch_id", "line"],
        {
            "alert_id": parse_integer(F.col("_f0")),
            "email": F.col("_f1"),
            "symbol": F.col("_f2"),
            "delay_ms": parse_integer(F.col("_f3")),
            "op": F.col("_f4"),
            "field": F.col("_f5"),
            "threshold": parse_decimal(F.col("_f6")),
            "_wide_enough": F.col("_n") >= 7,
        },
    )
    accepted = (
        F.col("_wide_enough")
        & F.col("alert_id").isNotNull()
        & F.col("delay_ms").isNotNull()
        & F.col("threshold").isNotNull()
    )
    return decoded.withColumn("accepted", accepted).drop("_wide_enough")


def decode_portfolios(lines: DataFrame) -> DataFrame:
    """``name,SYM:qty,...`` -> ``portfolio`` plus an array of legs and ``accepted``.

    Every later non-empty field is a leg ``symbol:quantity`` (extra ``:`` pieces
    ignored). One malformed leg rejects the whole line; a bare name is accepted
    with no legs.
    """
    f = _fields(F.col("line"))
    fields = F.col("_fields")
    raw_legs = F.filter(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), lambda x: x != F.lit(""))
    legs = F.transform(
        raw_legs,
        lambda x: F.struct(
            F.get(F.split(x, ":", -1), 0).alias("symbol"),
            parse_integer(F.get(F.split(x, ":", -1), 1)).alias("quantity"),
        ),
    )
    split = lines.withColumn("_fields", f)
    parsed = split.select(*lines.columns, F.get(F.col("_fields"), 0).alias("portfolio"), legs.alias("legs"))
    return _as_record(
        parsed,
        ["file", "line_no", "arrived_at", "batch_id", "line"],
        {
            "portfolio": F.col("portfolio"),
            "legs": F.col("legs"),
            "accepted": F.forall(F.col("legs"), lambda leg: leg["quantity"].isNotNull()),
        },
    )


def accepted_ticks(decoded: DataFrame) -> DataFrame:
    return decoded.filter("accepted").select(*TICK_COLUMNS)


def accepted_rules(decoded: DataFrame) -> DataFrame:
    return decoded.filter("accepted").select(*RULE_COLUMNS)


def explode_legs(decoded: DataFrame) -> DataFrame:
    """One holding row per leg of an accepted portfolio line; ``leg`` is 0-based."""
    return decoded.filter("accepted").select(
        "file",
        "line_no",
        "batch_id",
        "portfolio",
        F.posexplode("legs").alias("leg", "l"),
    ).select(
        "file",
        "line_no",
        "batch_id",
        "portfolio",
        F.col("leg").cast("int").alias("leg"),
        F.col("l.symbol").alias("symbol"),
        F.col("l.quantity").alias("quantity"),
    )


def rejected(decoded: DataFrame, source: str) -> DataFrame:
    """Lines a decoder could not read, with their identity and the raw text."""
    return decoded.filter(~F.col("accepted")).select(
        F.lit(source).alias("source"), "file", "line_no", "arrived_at", "batch_id", "line"
    )


def pack_portfolios(holdings: DataFrame) -> DataFrame:
    """Holding rows -> one ``name,SYM:qty,...`` line per source line (inverse of decoding).

    Grouping is per source line, so a group holds one line's legs.
    """
    packed = holdings.groupBy("file", "line_no").agg(
        F.first("portfolio").alias("portfolio"),
        F.sort_array(F.collect_list(F.struct("leg", "symbol", "quantity"))).alias("legs"),
    )
    body = F.array_join(
        F.transform(
            F.col("legs"),
            lambda leg: F.concat(F.lit(","), leg["symbol"], F.lit(":"), leg["quantity"].cast("string")),
        ),
        "",
    )
    return packed.select("file", "line_no", "portfolio", F.concat(F.col("portfolio"), body).alias("line"))
