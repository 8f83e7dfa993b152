SELECT symbol, alert_id, batch_id, kind, hit AS active, fired, last_triggered_ms FROM states
