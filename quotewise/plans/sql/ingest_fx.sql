SELECT * FROM rate_batch
