-- Cell coordinates from the last 11 characters of each path.
SELECT path,
       CASE WHEN ok THEN (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) END AS lat,
       CASE WHEN ok THEN (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) END AS lng,
       ok AS valid
FROM (SELECT path, right(path, 11) AS t,
             length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AS ok
      FROM hgt_files)
