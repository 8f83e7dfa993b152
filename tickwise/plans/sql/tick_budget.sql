SELECT symbol, CAST(ceil(864000000 / (SELECT count(*) FROM latest)) AS BIGINT) AS n_ticks,
    CAST(trunc(volume / ceil(864000000 / (SELECT count(*) FROM latest))) AS BIGINT) AS avg_volume
FROM latest
