-- Shared definitions for the bar reference queries (DuckDB dialect).
bar_dec AS (
    SELECT file, line_no, line, f[1] AS symbol,
        CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END AS date,
        CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS open,
        CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS high,
        CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS low,
        CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(trim(f[7]), '-?[0-9]+') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS volume,
        CASE WHEN regexp_full_match(trim(f[8]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[8]) AS DOUBLE)) THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS adj_close
    FROM (SELECT *, string_split(line, ',') AS f FROM bar_lines)
),
bars AS (
    SELECT file, line_no, symbol, date, open, high, low, close, volume, adj_close FROM bar_dec
    WHERE coalesce(symbol <> '', false) AND date IS NOT NULL
),
latest AS (
    SELECT DISTINCT symbol, date, open, high, low, close, volume, adj_close FROM (
        SELECT *, rank() OVER (PARTITION BY symbol ORDER BY date DESC, open DESC NULLS LAST, high DESC NULLS LAST,
            low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST) AS rk
        FROM bars)
    WHERE rk = 1
)
