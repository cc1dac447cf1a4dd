-- Global pixel origin, first base tile and offset of each staged cell.
WITH c AS (
  SELECT DISTINCT
         (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) AS lat,
         (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) AS lng
  FROM (SELECT right(path, 11) AS t, length FROM hgt_files
        WHERE length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AND length % 2 = 0))
SELECT lat, lng, gx0, gy0,
       CAST(floor(gx0 / 844) AS INTEGER) AS x0, CAST(floor(gy0 / 844) AS INTEGER) AS y0,
       CAST(((gx0 % 844) + 844) % 844 AS INTEGER) AS x_off, CAST(((gy0 % 844) + 844) % 844 AS INTEGER) AS y_off
FROM (SELECT lat, lng, CAST((180 + lng) * 1201 AS INTEGER) AS gx0, CAST((90 - lat) * 1201 AS INTEGER) AS gy0 FROM c)
