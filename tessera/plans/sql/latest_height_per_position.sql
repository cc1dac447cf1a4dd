-- Newest valid reading of every position.
SELECT lat, lng, r, c, h, observed_at, n AS n_readings
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY lat, lng, r, c) AS n
      FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200)
      WINDOW w AS (PARTITION BY lat, lng, r, c ORDER BY observed_at DESC, received_at DESC, sample_id DESC))
WHERE rn = 1
