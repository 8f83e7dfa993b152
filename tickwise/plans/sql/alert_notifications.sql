SELECT symbol, alert_id, batch_id, email AS recipient, 'Alert triggered!' AS subject,
    symbol || op || CAST(threshold AS VARCHAR) AS body
FROM fired
