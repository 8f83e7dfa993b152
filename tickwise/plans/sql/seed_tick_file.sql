SELECT CAST(-1 AS BIGINT) AS seq, symbol, (high + low) / 2 AS price, volume FROM latest
WHERE high IS NOT NULL AND low IS NOT NULL
