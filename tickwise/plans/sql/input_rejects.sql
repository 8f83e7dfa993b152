SELECT 'tick' AS source, file, line_no, arrived_at, batch_id, line FROM tick_dec
WHERE NOT (wide AND seq IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL)
UNION ALL
SELECT 'rule', file, line_no, arrived_at, batch_id, line FROM rule_dec
WHERE NOT (wide AND alert_id IS NOT NULL AND delay_ms IS NOT NULL AND threshold IS NOT NULL)
UNION ALL
SELECT 'portfolio', file, line_no, arrived_at, batch_id, line FROM port_dec WHERE NOT ok
