-- Per rule, a step-by-step state machine over its evaluations in order.
cd_ev AS (
    SELECT symbol, alert_id, batch_id, hit, delay_ms,
        row_number() OVER (PARTITION BY symbol, alert_id ORDER BY batch_id, kind_order) AS rn
    FROM evaluations
),
cd AS (
    SELECT symbol, alert_id, rn, batch_id, delay_ms, hit AS active,
        CASE WHEN hit THEN 2000 * batch_id END AS last_ms, hit AS fired
    FROM cd_ev WHERE rn = 1
    UNION ALL
    SELECT e.symbol, e.alert_id, e.rn, e.batch_id, e.delay_ms,
        CASE WHEN c.active AND 2000 * e.batch_id - c.last_ms <= e.delay_ms THEN c.active ELSE e.hit END,
        CASE WHEN c.active AND 2000 * e.batch_id - c.last_ms <= e.delay_ms THEN c.last_ms
             WHEN e.hit AND NOT c.active THEN 2000 * e.batch_id ELSE c.last_ms END,
        CASE WHEN c.active AND 2000 * e.batch_id - c.last_ms <= e.delay_ms THEN false
             ELSE e.hit AND NOT c.active END
    FROM cd c JOIN cd_ev e ON e.symbol = c.symbol AND e.alert_id = c.alert_id AND e.rn = c.rn + 1
)
SELECT c.batch_id, c.alert_id, r.email, c.symbol, true AS active, r.delay_ms, 2000 * c.batch_id AS last_triggered_ms,
    r.op, r.field, r.threshold
FROM cd c JOIN registry r USING (symbol, alert_id) WHERE c.fired
