-- Late readings and worst delay per UTC arrival day.
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS n_samples,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 86400000000) AS n_late,
       CAST(max(floor((epoch_us(received_at) - epoch_us(observed_at)) / 1000000)) AS BIGINT) AS max_delay_s
FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples)
GROUP BY 1
