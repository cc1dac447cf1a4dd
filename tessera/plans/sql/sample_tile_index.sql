-- Every valid reading on the global grid.
SELECT sample_id, CAST(gx AS INTEGER) AS gx, CAST(gy AS INTEGER) AS gy, 8 AS z,
       CAST(floor(gx / 844) AS INTEGER) AS x, CAST(floor(gy / 844) AS INTEGER) AS y,
       CAST(gx % 844 AS INTEGER) AS px, CAST(gy % 844 AS INTEGER) AS py, h
FROM (SELECT sample_id, lat, lng, r, c, h, received_at, (180 + lng) * 1201 + c AS gx, (90 - lat) * 1201 + r AS gy FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200))
