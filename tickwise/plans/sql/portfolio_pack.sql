SELECT file, line_no, portfolio,
    portfolio || string_agg(',' || symbol || ':' || CAST(quantity AS VARCHAR), '' ORDER BY leg) AS line
FROM holdings GROUP BY file, line_no, portfolio
