-- Shared definitions for the listing reference queries (DuckDB dialect).
listing AS (
    SELECT file, line_no, f[1] AS symbol, f[2] AS name
    FROM (SELECT file, line_no, string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM listing_lines)
    WHERE len(f) >= 2
),
alpha AS (
    SELECT * FROM listing WHERE regexp_full_match(symbol, '\p{L}+')
),
chunks AS (
    SELECT CAST(n // 8 AS BIGINT) AS chunk_id, list(symbol ORDER BY symbol) AS symbols
    FROM (SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS n FROM alpha)
    GROUP BY n // 8
),
ranges AS (
    SELECT CAST(d AS DATE) AS start_date, CAST(d + INTERVAL 6 MONTH - INTERVAL 1 DAY AS DATE) AS end_date
    FROM range(TIMESTAMP '2014-01-01', TIMESTAMP '2024-01-01', INTERVAL 6 MONTH) t(d)
)
