SELECT c.chunk_id, r.start_date, r.end_date, c.symbols,
    'q?w=(' || array_to_string(list_transform(c.symbols, lambda s: 'symbol%20%3D%20%22' || s || '%22'), '%20or%20')
        || ')&s=' || strftime(r.start_date, '%Y-%m-%d') || '&e=' || strftime(r.end_date, '%Y-%m-%d') AS url
FROM chunks c, ranges r
