SELECT batch_id, CAST(rank AS INTEGER) AS rank, seq, symbol, price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY seq, symbol, price, volume, file, line_no) AS rank
    FROM ticks)
WHERE rank <= 10
