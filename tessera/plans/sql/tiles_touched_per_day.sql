-- Valid readings and distinct base tiles per UTC arrival day.
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS n_samples,
       count(DISTINCT (CAST(floor(gx / 844) AS INTEGER), CAST(floor(gy / 844) AS INTEGER))) AS n_tiles
FROM (SELECT sample_id, lat, lng, r, c, h, received_at, (180 + lng) * 1201 + c AS gx, (90 - lat) * 1201 + r AS gy FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples WHERE h IS NOT NULL AND r BETWEEN 0 AND 1200 AND c BETWEEN 0 AND 1200))
GROUP BY 1
