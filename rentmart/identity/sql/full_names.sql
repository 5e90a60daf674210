-- DuckDB counts edits in bytes, so `code` respells each name with one byte per code point.
WITH names AS (
  SELECT
    id,
    nullif(lower(trim(firstname, ' ')), '') || ' ' || nullif(lower(trim(othernames, ' ')), '')
      AS name
  FROM current_tenants
),
alphabet AS (
  SELECT
    string_agg(letter, '' ORDER BY place) AS letters,
    string_agg(chr(place), '' ORDER BY place) AS bytes
  FROM (
    SELECT letter, (row_number() OVER (ORDER BY letter))::INTEGER AS place
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM names)
  )
)
SELECT id, name, translate(name, (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)) AS code
FROM names
WHERE name IS NOT NULL
