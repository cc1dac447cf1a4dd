-- Readings that cannot be placed or have no height, with the first reason that applies.
SELECT sample_id,
       CASE WHEN r NOT BETWEEN 0 AND 1200 OR c NOT BETWEEN 0 AND 1200 THEN 'position' ELSE 'no_height' END AS reason
FROM (SELECT DISTINCT ON (sample_id) * FROM height_samples)
WHERE r NOT BETWEEN 0 AND 1200 OR c NOT BETWEEN 0 AND 1200 OR h IS NULL
