-- Shared definitions for the alerting reference queries (DuckDB dialect).
-- Line tables: one row per distinct line, micro-batch = floor(arrival in us / 2e6).
tick_all AS (
    SELECT file, line_no, arrived_at, line, epoch_us(arrived_at) // 2000000 AS batch_id FROM tick_lines
),
rule_all AS (
    SELECT file, line_no, arrived_at, line, epoch_us(arrived_at) // 2000000 AS batch_id FROM rule_lines
),
port_all AS (
    SELECT file, line_no, arrived_at, line, epoch_us(arrived_at) // 2000000 AS batch_id FROM portfolio_lines
),
tick_dec AS (
    SELECT DISTINCT file, line_no, arrived_at, line, batch_id,
        len(f) >= 4 AS wide,
        CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS seq,
        f[2] AS symbol,
        CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(trim(f[4]), '-?[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS volume
    FROM (SELECT *, string_split(line, ',') AS f FROM tick_all)
),
ticks AS (
    SELECT file, line_no, batch_id, seq, symbol, price, volume FROM tick_dec
    WHERE wide AND seq IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
),
rule_dec AS (
    SELECT DISTINCT file, line_no, arrived_at, line, batch_id,
        len(f) >= 7 AS wide,
        CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS alert_id,
        f[2] AS email, f[3] AS symbol,
        CASE WHEN regexp_full_match(trim(f[4]), '-?[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS delay_ms,
        f[5] AS op, f[6] AS field,
        CASE WHEN regexp_full_match(trim(f[7]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS threshold
    FROM (SELECT *, string_split(line, ',') AS f FROM rule_all)
),
rules AS (
    SELECT file, line_no, batch_id, alert_id, email, symbol, delay_ms, op, field, threshold FROM rule_dec
    WHERE wide AND alert_id IS NOT NULL AND delay_ms IS NOT NULL AND threshold IS NOT NULL
),
port_split AS (
    SELECT file, line_no, arrived_at, line, batch_id, f[1] AS portfolio,
        list_transform(list_filter(f[2:], lambda x: x <> ''), lambda x: string_split(x, ':')) AS legs
    FROM (SELECT DISTINCT *, string_split(line, ',') AS f FROM port_all)
),
port_dec AS (
    SELECT *, coalesce(list_bool_and(list_transform(legs, lambda p:
        coalesce(regexp_full_match(trim(p[2]), '-?[0-9]+') AND TRY_CAST(trim(p[2]) AS BIGINT) IS NOT NULL, false))), true) AS ok
    FROM port_split
),
holdings AS (
    SELECT file, line_no, batch_id, portfolio, CAST(leg AS INTEGER) AS leg, l[1] AS symbol,
        CAST(trim(l[2]) AS BIGINT) AS quantity
    FROM (SELECT *, unnest(legs) AS l, generate_subscripts(legs, 1) - 1 AS leg FROM port_dec WHERE ok)
),
last_batch AS (
    SELECT max(batch_id) AS l FROM (
        SELECT batch_id FROM tick_all UNION ALL SELECT batch_id FROM rule_all UNION ALL SELECT batch_id FROM port_all)
),
-- Quotes: earliest tick per symbol and batch.
quotes AS (
    SELECT batch_id, symbol, seq, price, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, batch_id ORDER BY seq, price, volume) AS rn FROM ticks)
    WHERE rn = 1
),
registry AS (
    SELECT symbol, alert_id, batch_id AS registered_batch, email, delay_ms, op, field, threshold FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, alert_id
                                     ORDER BY batch_id, email, delay_ms, op, field, threshold) AS rn FROM rules)
    WHERE rn = 1
),
-- Portfolio legs: admitted at the first batch of the pair, quantities of that batch summed.
pairs AS (
    SELECT portfolio, symbol, batch_id AS registered_batch, sum(quantity)::BIGINT AS quantity
    FROM (SELECT *, min(batch_id) OVER (PARTITION BY portfolio, symbol) AS first_batch FROM holdings)
    WHERE batch_id = first_batch
    GROUP BY portfolio, symbol, batch_id
),
registrations AS (
    SELECT p.portfolio, p.symbol, p.registered_batch, p.quantity, q.price AS registration_price,
        CASE WHEN q.price IS NOT NULL THEN p.registered_batch
             ELSE (SELECT min(batch_id) FROM quotes q2 WHERE q2.symbol = p.symbol AND q2.batch_id > p.registered_batch)
        END AS priced_batch
    FROM pairs p ASOF LEFT JOIN quotes q ON p.symbol = q.symbol AND p.registered_batch >= q.batch_id
),
leg_batches AS (
    SELECT portfolio, symbol, quantity, registration_price,
        unnest(generate_series(priced_batch, (SELECT l FROM last_batch))) AS batch_id
    FROM registrations WHERE priced_batch IS NOT NULL
),
leg_prices AS (
    SELECT lb.portfolio, lb.symbol, lb.batch_id, lb.quantity, q.price, lb.registration_price
    FROM leg_batches lb ASOF JOIN quotes q ON lb.symbol = q.symbol AND lb.batch_id >= q.batch_id
),
pvalues AS (
    SELECT portfolio, batch_id, CAST(sum(quantity * CAST(price AS DECIMAL(26,6))) AS DOUBLE) AS value
    FROM leg_prices GROUP BY portfolio, batch_id
),
observations AS (
    SELECT batch_id, 'symbol' AS kind, symbol, seq, price, volume FROM quotes
    UNION ALL
    SELECT batch_id, 'portfolio', portfolio, 0, value, 1 FROM pvalues
),
evaluations AS (
    SELECT r.*, o.batch_id, o.kind, CASE WHEN o.kind = 'portfolio' THEN 0 ELSE 1 END AS kind_order,
        coalesce(CASE
            WHEN r.field = 'P' AND r.op = '>' THEN o.price > r.threshold
            WHEN r.field = 'P' AND r.op = '<' THEN o.price < r.threshold
            WHEN r.field = 'V' AND r.op = '>' THEN o.volume > r.threshold
            WHEN r.field = 'V' AND r.op = '<' THEN o.volume < r.threshold
            ELSE false END, false) AS hit
    FROM registry r JOIN observations o ON o.symbol = r.symbol AND o.batch_id >= r.registered_batch
),
states AS (
    SELECT *, 2000 * max(CASE WHEN fired THEN batch_id END) OVER (
            PARTITION BY symbol, alert_id ORDER BY batch_id, kind_order
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_triggered_ms
    FROM (SELECT *, hit AND NOT coalesce(lag(hit) OVER (PARTITION BY symbol, alert_id ORDER BY batch_id, kind_order), false) AS fired
          FROM evaluations)
),
fired AS (
    SELECT batch_id, alert_id, email, symbol, true AS active, delay_ms, 2000 * batch_id AS last_triggered_ms,
        op, field, threshold
    FROM states WHERE fired
)
