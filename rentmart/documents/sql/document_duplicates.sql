SELECT
  sha256(content) AS content_sha256,
  octet_length(content) AS byte_count,
  count(*) AS copies,
  count(DISTINCT tenantid) AS tenant_count,
  min(id) AS keep_id,
  byte_count * (copies - 1) AS spare_bytes
FROM document_contents
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) > 1
