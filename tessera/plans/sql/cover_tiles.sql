-- Base tiles each staged cell overlaps and the cell's window in each.
WITH c AS (
  SELECT DISTINCT
         (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) AS lat,
         (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) AS lng
  FROM (SELECT right(path, 11) AS t, length FROM hgt_files
        WHERE length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AND length % 2 = 0)),
o AS (SELECT lat, lng, (180 + lng) * 1201 AS gx0, (90 - lat) * 1201 AS gy0 FROM c),
t AS (
  SELECT lat, lng, gx0, gy0, x, y
  FROM o,
       range(CAST(floor(gx0 / 844) AS BIGINT), CAST(floor((gx0 + 1200) / 844) AS BIGINT) + 1) rx(x),
       range(CAST(floor(gy0 / 844) AS BIGINT), CAST(floor((gy0 + 1200) / 844) AS BIGINT) + 1) ry(y))
SELECT lat, lng, 8 AS z, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y,
       CAST(greatest(x * 844, gx0) - gx0 AS INTEGER) AS col0,
       CAST(greatest(y * 844, gy0) - gy0 AS INTEGER) AS row0,
       CAST(least((x + 1) * 844, gx0 + 1201) - greatest(x * 844, gx0) AS INTEGER) AS n_cols,
       CAST(least((y + 1) * 844, gy0 + 1201) - greatest(y * 844, gy0) AS INTEGER) AS n_rows,
       CAST(greatest(x * 844, gx0) - x * 844 AS INTEGER) AS col_off,
       CAST(greatest(y * 844, gy0) - y * 844 AS INTEGER) AS row_off
FROM t
