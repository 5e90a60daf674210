WITH spellings AS MATERIALIZED (SELECT name, code, count(*) AS uses FROM full_names GROUP BY ALL)
SELECT
  a.name,
  a.uses AS name_count,
  b.name AS suggestion,
  b.uses AS suggestion_count,
  levenshtein(a.code, b.code)::INTEGER AS distance
FROM spellings a
JOIN spellings b ON b.uses > a.uses
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY b.uses DESC, distance, b.name) = 1
