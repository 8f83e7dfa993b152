SELECT file, line_no, batch_id, seq, symbol, price, volume FROM ticks
