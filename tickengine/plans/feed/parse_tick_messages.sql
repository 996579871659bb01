SELECT record_id, msg_partition, tick_time, symbol, type, exchange, market, price, size, bid, ask,
       volume, is_continuous, serial, id, channel, yesterday_price
FROM topic_ticks
