-- Parent and quadrant of every stored tile above zoom 0, and whether the parent key is stored.
WITH t AS (
  SELECT key, z - 1 AS parent_z, CAST(floor(x / 2) AS INTEGER) AS parent_x, CAST(floor(y / 2) AS INTEGER) AS parent_y,
         CAST(x % 2 + 2 * (y % 2) AS INTEGER) AS quadrant
  FROM tile_store WHERE z > 0)
SELECT key, parent_z, parent_x, parent_y,
       CAST(parent_z AS VARCHAR) || '/' || CAST(parent_x AS VARCHAR) || '/' || CAST(parent_y AS VARCHAR) AS parent_key,
       quadrant,
       (CAST(parent_z AS VARCHAR) || '/' || CAST(parent_x AS VARCHAR) || '/' || CAST(parent_y AS VARCHAR)) IN (SELECT key FROM tile_store) AS parent_stored
FROM t
