-- Feed volume and valid-reading summary per cell.
WITH v AS (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200),
s AS (SELECT lat, lng, count(*) AS n_samples, count(DISTINCT (r, c)) AS n_positions,
             count(*) FILTER (WHERE h = -32768) AS n_void, max(h) AS max_h,
             min(observed_at) AS first_observed, max(observed_at) AS last_observed
      FROM v GROUP BY lat, lng),
a AS (SELECT lat, lng, count(*) AS n_rows FROM height_samples GROUP BY lat, lng)
SELECT a.lat, a.lng, a.n_rows, coalesce(s.n_samples, 0) AS n_samples, coalesce(s.n_positions, 0) AS n_positions,
       coalesce(s.n_void, 0) AS n_void, s.max_h, s.first_observed, s.last_observed
FROM a LEFT JOIN s USING (lat, lng)
