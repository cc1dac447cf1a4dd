-- Staged paths, distinct located cells and rejected files.
WITH f AS (
  SELECT right(path, 11) AS t,
         length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AND length % 2 = 0 AS ok
  FROM hgt_files),
c AS (
  SELECT ok,
         CASE WHEN ok THEN (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) END AS lat,
         CASE WHEN ok THEN (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) END AS lng
  FROM f)
SELECT CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n_staged,
       CAST(count(DISTINCT (lat, lng)) FILTER (WHERE ok) AS BIGINT) AS n_cells,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_rejected
FROM c
