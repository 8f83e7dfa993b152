SELECT r.symbol, r.batch_id, q.batch_id AS quote_batch, q.seq, q.price, q.volume
FROM (SELECT DISTINCT symbol, registered_batch AS batch_id FROM pairs) r
ASOF JOIN quotes q ON r.symbol = q.symbol AND r.batch_id >= q.batch_id
