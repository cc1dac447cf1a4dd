-- Decodability of each file by name and length.
SELECT path,
       CASE WHEN ok THEN (CASE WHEN upper(substr(t, 1, 1)) = 'S' THEN -1 ELSE 1 END) * CAST(substr(t, 2, 2) AS INTEGER) END AS lat,
       CASE WHEN ok THEN (CASE WHEN upper(substr(t, 4, 1)) = 'W' THEN -1 ELSE 1 END) * CAST(substr(t, 5, 3) AS INTEGER) END AS lng,
       length,
       CASE WHEN NOT ok THEN 'bad_name'
            WHEN length = 0 THEN 'empty'
            WHEN length % 2 = 1 THEN 'odd_length'
            WHEN length < 2884802 THEN 'short'
            WHEN length > 2884802 THEN 'long'
            ELSE 'ok' END AS status
FROM (SELECT path, length, right(path, 11) AS t,
             length(path) >= 11 AND regexp_matches(right(path, 11), '^.[0-9]{2}.[0-9]{3}') AS ok
      FROM hgt_files)
