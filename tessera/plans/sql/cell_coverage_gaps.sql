-- Base tiles with valid feed readings that no staged cell overlaps.
WITH feed AS (
  SELECT 8 AS z, CAST(floor(((180 + lng) * 1201 + c) / 844) AS INTEGER) AS x,
         CAST(floor(((90 - lat) * 1201 + r) / 844) AS INTEGER) AS y,
         count(*) AS n_samples, min(received_at) AS first_received
  FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200)
  GROUP BY 1, 2, 3),
c AS (
  SELECT DISTINCT
         (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) AS lat,
         (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) AS lng
  FROM (SELECT right(path, 11) AS t, length FROM hgt_files
        WHERE length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AND length % 2 = 0)),
o AS (SELECT (180 + lng) * 1201 AS gx0, (90 - lat) * 1201 AS gy0 FROM c),
cells AS (SELECT DISTINCT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y FROM o,
        range(CAST(floor(gx0 / 844) AS BIGINT), CAST(floor((gx0 + 1200) / 844) AS BIGINT) + 1) rx(x),
        range(CAST(floor(gy0 / 844) AS BIGINT), CAST(floor((gy0 + 1200) / 844) AS BIGINT) + 1) ry(y))
SELECT f.z, f.x, f.y, f.n_samples, f.first_received
FROM feed f WHERE NOT EXISTS (SELECT 1 FROM cells t WHERE t.x = f.x AND t.y = f.y)
