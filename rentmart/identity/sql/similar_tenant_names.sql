SELECT a.id AS tenant_id_a, b.id AS tenant_id_b, levenshtein(a.code, b.code)::INTEGER AS distance
FROM full_names a
JOIN full_names b ON a.id < b.id AND abs(length(a.code) - length(b.code)) <= 2
WHERE distance <= 2
