"""Edge cases of single operators, on small rows built here (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.batches import batch_id_of
from tickwise.operators import bars, decode, listings, portfolios, quotes, rules


def _lines(spark, lines, batch=0):
    rows = [("f.txt", i, dt.datetime(1970, 1, 1, 0, 0, 2 * batch), line) for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file string, line_no int, arrived_at timestamp, line string")
    return df.withColumn("batch_id", batch_id_of(F.col("arrived_at")))


def test_tick_decoding_accepts_and_rejects(spark):
    lines = ["1,AAA,x,5", "1,AAA", "1,AAA,2.5,3,extra", "2, BBB , 7.5 , 4 ", "3,CCC,1e2,5e3", "4,DDD,-1,0",
             "99999999999999999999,EEE,1,1", "5,FFF,1e999,1", "", "6,GGG,.5,7"]
    decoded = decode.decode_ticks(_lines(spark, lines))
    accepted = {r["line_no"]: (r["seq"], r["symbol"], r["price"], r["volume"]) for r in decode.accepted_ticks(decoded).collect()}
    assert accepted == {3: (1, "AAA", 2.5, 3), 4: (2, " BBB ", 7.5, 4), 6: (4, "DDD", -1.0, 0), 10: (6, "GGG", 0.5, 7)}
    rejected = {r["line_no"] for r in decode.rejected(decoded, "tick").collect()}
    assert rejected == {1, 2, 5, 7, 8, 9}


def test_rule_decoding_keeps_text_as_written(spark):
    lines = ["7,A@x.com,AAA,2000, >,p,1.5", "8,a@x.com,BBB,-5,<,V,3", "9,a@x.com,CCC,abc,<,V,3", "10,a,b,1,<,P"]
    got = {r["alert_id"]: (r["op"], r["field"], r["delay_ms"])
           for r in decode.accepted_rules(decode.decode_rules(_lines(spark, lines))).collect()}
    assert got == {7: (" >", "p", 2000), 8: ("<", "V", -5)}


def test_portfolio_legs(spark):
    lines = ["_X", "_X,AAA:1,AAA:2", "_Y,BBB:-3,,CCC:4:extra", "_Z,AAA:", "_Z,AAA:1.5", "_W,:5", "_V,SYM"]
    decoded = decode.decode_portfolios(_lines(spark, lines))
    legs = sorted((r["line_no"], r["leg"], r["symbol"], r["quantity"]) for r in decode.explode_legs(decoded).collect())
    assert legs == [(2, 0, "AAA", 1), (2, 1, "AAA", 2), (3, 0, "BBB", -3), (3, 1, "CCC", 4), (6, 0, "", 5)]
    assert {r["line_no"] for r in decode.rejected(decoded, "portfolio").collect()} == {4, 5, 7}


def test_pack_inverts_legs(spark):
    lines = ["_P,AAA:10,BBB:20", "_Q,AAA:007,BBB: 5"]
    packed = decode.pack_portfolios(decode.explode_legs(decode.decode_portfolios(_lines(spark, lines))))
    assert {r["line_no"]: r["line"] for r in packed.collect()} == {1: "_P,AAA:10,BBB:20", 2: "_Q,AAA:7,BBB:5"}


def test_registry_first_definition_wins(spark):
    first = decode.accepted_rules(decode.decode_rules(_lines(spark, ["1,a@x.com,AAA,0,>,P,100"], batch=0)))
    later = decode.accepted_rules(decode.decode_rules(_lines(spark, ["1,a@x.com,AAA,0,>,P,50", "1,a@x.com,BBB,0,>,P,7"], batch=3)))
    reg = {(r["symbol"], r["alert_id"]): (r["threshold"], r["registered_batch"])
           for r in rules.rule_registry(first.unionByName(later)).collect()}
    assert reg == {("AAA", 1): (100.0, 0), ("BBB", 1): (7.0, 3)}


def test_latest_bar_crosses_year_boundary(spark):
    lines = ["AAA,2015-12-31,1,2,1,2,10,2", "AAA,2016-01-04,1,2,1,2,10,2", "BBB,2016/01/04,1,2,1,2,10,2",
             "BBB,2016-01-04,1,2,1,2,10,2", "BBB,2016-01-04,3,,1,2,null,2", ",2016-01-05,1,2,1,2,1,1", "CCC,2016-02-30,1"]
    df = spark.createDataFrame([("b", i, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    decoded = bars.decode_bars(df)
    latest = {r["symbol"]: (r["date"], r["open"], r["high"], r["volume"]) for r in bars.latest_bars(bars.accepted_bars(decoded)).collect()}
    assert latest == {"AAA": (dt.date(2016, 1, 4), 1.0, 2.0, 10), "BBB": (dt.date(2016, 1, 4), 3.0, None, None)}
    assert {r["line_no"] for r in bars.rejected_bars(decoded).collect()} == {2, 5, 6}


def test_tick_budget(spark):
    latest = spark.createDataFrame(
        [("A", 3, 1.0, 2.0), ("B", 3, 1.0, 2.0), ("C", None, 1.0, 2.0)], "symbol string, volume bigint, high double, low double"
    )
    budget = {r["symbol"]: (r["n_ticks"], r["avg_volume"]) for r in bars.tick_budget(latest, 10).collect()}
    assert budget == {"A": (4, 0), "B": (4, 0), "C": (4, None)}


def test_listing_cut_and_letters(spark):
    lines = ["AAA", "AAA||", "AAA||x", "BRK.A|Berkshire", "AB1|x", "|empty", "Éa|accent", "", "abc|lower|z"]
    df = spark.createDataFrame([("l.txt", i, l) for i, l in enumerate(lines)], "file string, line_no bigint, line string")
    directory = listings.listing_symbols(df)
    assert sorted((r["symbol"], r["name"]) for r in directory.collect()) == sorted(
        [("AAA", ""), ("BRK.A", "Berkshire"), ("AB1", "x"), ("", "empty"), ("Éa", "accent"), ("abc", "lower")]
    )
    assert sorted(r["symbol"] for r in listings.alpha_symbols(directory).collect()) == ["AAA", "abc", "Éa"]


def test_chunks_of_eight(spark):
    symbols = spark.createDataFrame([(chr(65 + i) * 2,) for i in range(17)], "symbol string")
    chunks = {r["chunk_id"]: r["symbols"] for r in listings.symbol_chunks(symbols).collect()}
    assert [len(chunks[i]) for i in range(3)] == [8, 8, 1]
    assert chunks[0][0] == "AA" and chunks[2] == ["QQ"]


def test_half_year_ranges_are_contiguous():
    ranges = listings.half_year_ranges(dt.date(2014, 1, 1), dt.date(2015, 12, 31))
    assert ranges == [
        (dt.date(2014, 1, 1), dt.date(2014, 6, 30)), (dt.date(2014, 7, 1), dt.date(2014, 12, 31)),
        (dt.date(2015, 1, 1), dt.date(2015, 6, 30)), (dt.date(2015, 7, 1), dt.date(2015, 12, 31)),
    ]


def test_unpriced_leg_waits_for_first_quote(spark):
    pairs = spark.createDataFrame([("_P", "AAA", 1, 10)], "portfolio string, symbol string, registered_batch bigint, quantity bigint")
    q = spark.createDataFrame([(3, "AAA", 1, 5.0, 1)], "batch_id bigint, symbol string, seq bigint, price double, volume bigint")
    prices = quotes.prices_by_batch(q, F.lit(5).cast("bigint"))
    reg = portfolios.leg_registration_prices(pairs, prices, quotes.first_quote_batches(q)).collect()[0]
    assert reg["registration_price"] is None and reg["priced_batch"] == 3
    deferred = portfolios.leg_prices_by_batch(portfolios.leg_registration_prices(pairs, prices, quotes.first_quote_batches(q)), prices, F.lit(5).cast("bigint"))
    assert sorted(r["batch_id"] for r in deferred.collect()) == [3, 4, 5]
    dropped = portfolios.leg_prices_by_batch(
        portfolios.leg_registration_prices(pairs, prices, quotes.first_quote_batches(q)), prices, F.lit(5).cast("bigint"), "drop"
    )
    assert dropped.count() == 0
