sent AS (
    SELECT t.*, min(t.batch_id) OVER (PARTITION BY t.seq, t.symbol, t.price, t.volume) < t.batch_id AS again,
        coalesce(t.seq < max(t.seq) OVER (PARTITION BY t.symbol ORDER BY t.batch_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS old
    FROM ticks t
),
stale AS (
    SELECT s.file, s.batch_id, count(DISTINCT s.symbol) AS n FROM sent s
    JOIN quotes q USING (symbol, batch_id, seq, price, volume) WHERE s.old GROUP BY ALL
),
judged AS (
    SELECT file, batch_id, count(*) AS accepted, count(*) FILTER (again) AS repeated, count(*) FILTER (old AND NOT again) AS late
    FROM sent GROUP BY ALL
)
SELECT l.file, l.batch_id, l.lines, l.lines - coalesce(j.accepted, 0) AS rejected, coalesce(j.repeated, 0) AS repeated,
    coalesce(j.late, 0) AS late, coalesce(s.n, 0) AS stale_quotes
FROM (SELECT file, batch_id, count(*) AS lines FROM tick_dec GROUP BY ALL) l
LEFT JOIN judged j USING (file, batch_id) LEFT JOIN stale s USING (file, batch_id)
