SELECT portfolio, symbol, batch_id, quantity, price FROM leg_prices
