-- Covered feed pixels per band of every base tile.
SELECT z, x, y, CASE WHEN h <= 0 THEN 0 WHEN h <= 200 THEN 1 WHEN h <= 600 THEN 2 WHEN h <= 2000 THEN 3 WHEN h <= 3500 THEN 4 ELSE 5 END AS band,
       count(*) AS n_pixels
FROM (SELECT 8 AS z, CAST(floor(gx / 844) AS INTEGER) AS x, CAST(floor(gy / 844) AS INTEGER) AS y,
       CAST(gx % 844 AS INTEGER) AS px, CAST(gy % 844 AS INTEGER) AS py,
       CAST(greatest(max(h), 0) AS INTEGER) AS h, count(*) AS n_readings
FROM (SELECT sample_id, lat, lng, r, c, h, received_at, (180 + lng) * 1201 + c AS gx, (90 - lat) * 1201 + r AS gy FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200))
GROUP BY 1, 2, 3, 4, 5)
GROUP BY 1, 2, 3, 4
