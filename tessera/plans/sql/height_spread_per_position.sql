-- Positions with two or more valid non-void readings.
SELECT lat, lng, r, c, count(*) AS n_readings, min(h) AS min_h, max(h) AS max_h, CAST(max(h) - min(h) AS INTEGER) AS spread
FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200) WHERE h <> -32768
GROUP BY lat, lng, r, c HAVING count(*) >= 2
