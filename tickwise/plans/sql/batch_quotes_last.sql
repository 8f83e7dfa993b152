SELECT batch_id, symbol, seq, price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, batch_id ORDER BY seq DESC, price DESC, volume DESC) AS rn
    FROM ticks)
WHERE rn = 1
