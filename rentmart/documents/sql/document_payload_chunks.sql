SELECT
  id AS document_id,
  chunk_no::INTEGER AS chunk_no,
  chunk_count,
  substr(documentdata, (chunk_no - 1) * 16000 + 1, 16000) AS chunk
FROM (
  SELECT
    *,
    greatest(ceil(length(documentdata) / 16000), 1)::INTEGER AS chunk_count,
    unnest(generate_series(1, chunk_count)) AS chunk_no
  FROM current_tenancy_documents
)
