-- One row per reading.
SELECT DISTINCT ON (sample_id) sample_id, lat, lng, r, c, h, source, observed_at, received_at FROM height_samples
