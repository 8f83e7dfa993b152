SELECT symbol, batch_id, seq, price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY batch_id DESC) AS rn FROM quotes)
WHERE rn = 1
