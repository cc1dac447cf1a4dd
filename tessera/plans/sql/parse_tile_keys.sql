-- Row keys parsed and checked against z, x, y.
SELECT key, kz, kx, ky,
       coalesce(kz = z AND kx = x AND ky = y, false) AS matches,
       CAST(z AS VARCHAR) || '/' || CAST(x AS VARCHAR) || '/' || CAST(y AS VARCHAR) AS canonical
FROM (SELECT key, z, x, y,
             CASE WHEN ok THEN TRY_CAST(regexp_extract(key, '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INTEGER) END AS kz0,
             CASE WHEN ok THEN TRY_CAST(regexp_extract(key, '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INTEGER) END AS kx0,
             CASE WHEN ok THEN TRY_CAST(regexp_extract(key, '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INTEGER) END AS ky0
      FROM (SELECT *, regexp_matches(key, '^([0-9]+)/([0-9]+)/([0-9]+)$') AS ok FROM tile_store)) p,
     LATERAL (SELECT CASE WHEN kz0 IS NOT NULL AND kx0 IS NOT NULL AND ky0 IS NOT NULL THEN kz0 END AS kz,
                     CASE WHEN kz0 IS NOT NULL AND kx0 IS NOT NULL AND ky0 IS NOT NULL THEN kx0 END AS kx,
                     CASE WHEN kz0 IS NOT NULL AND kx0 IS NOT NULL AND ky0 IS NOT NULL THEN ky0 END AS ky)
