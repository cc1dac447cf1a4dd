-- Tiles at every zoom touched by cells of files delivered at or after the median delivery time.
WITH since AS (SELECT modification_time AS t FROM hgt_files ORDER BY modification_time
               LIMIT 1 OFFSET (SELECT CAST(ceil(count(*) / 2) AS BIGINT) - 1 FROM hgt_files)),
c AS (SELECT DISTINCT
             (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) AS lat,
             (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) AS lng
      FROM (SELECT right(path, 11) AS t FROM hgt_files
            WHERE modification_time >= (SELECT t FROM since)
              AND length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AND length % 2 = 0)),
o AS (SELECT (180 + lng) * 1201 AS gx0, (90 - lat) * 1201 AS gy0 FROM c),
b AS (SELECT DISTINCT x, y FROM o,
        range(CAST(floor(gx0 / 844) AS BIGINT), CAST(floor((gx0 + 1200) / 844) AS BIGINT) + 1) rx(x),
        range(CAST(floor(gy0 / 844) AS BIGINT), CAST(floor((gy0 + 1200) / 844) AS BIGINT) + 1) ry(y)),
a AS (SELECT DISTINCT CAST(z AS INTEGER) AS z, CAST(x >> (8 - z) AS INTEGER) AS x, CAST(y >> (8 - z) AS INTEGER) AS y FROM b, range(0, 9) t(z))
SELECT z, x, y, CAST(z AS VARCHAR) || '/' || CAST(x AS VARCHAR) || '/' || CAST(y AS VARCHAR) AS key FROM a
