SELECT
  id AS document_id,
  CASE
    WHEN documentdata IS NULL THEN 'missing'
    WHEN content IS NULL THEN 'malformed'
    WHEN try(decode(content)) IS NULL THEN 'binary'
    ELSE 'text'
  END AS outcome,
  octet_length(content) AS byte_count,
  sha256(content) AS content_sha256,
  try(decode(content)) AS content_text
FROM document_contents
