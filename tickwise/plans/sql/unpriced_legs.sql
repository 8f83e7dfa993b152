SELECT portfolio, symbol, registered_batch, quantity, priced_batch FROM registrations WHERE registration_price IS NULL
