-- Band and map colour of every distinct height.
SELECT h, band,
       CASE band WHEN 0 THEN 0 WHEN 1 THEN 0 WHEN 2 THEN 119 WHEN 3 THEN 115 WHEN 4 THEN 204 ELSE (CASE WHEN h >= 9000 THEN 204 ELSE 242 END) END AS red,
       CASE band WHEN 0 THEN 75 WHEN 1 THEN 179 WHEN 2 THEN 119 WHEN 3 THEN 77 WHEN 4 THEN 153 ELSE (CASE WHEN h >= 9000 THEN 153 ELSE 242 END) END AS green,
       CASE band WHEN 0 THEN 255 WHEN 1 THEN 0 WHEN 2 THEN 60 WHEN 3 THEN 38 WHEN 4 THEN 102 ELSE (CASE WHEN h >= 9000 THEN 102 ELSE 242 END) END AS blue
FROM (SELECT h, CASE WHEN h <= 0 THEN 0 WHEN h <= 200 THEN 1 WHEN h <= 600 THEN 2 WHEN h <= 2000 THEN 3 WHEN h <= 3500 THEN 4 ELSE 5 END AS band
      FROM (SELECT DISTINCT h FROM height_samples WHERE h IS NOT NULL))
