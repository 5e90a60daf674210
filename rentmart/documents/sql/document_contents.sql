SELECT
  id,
  tenantid,
  documentdata,
  CASE WHEN len([v FOR v IN byte_values IF v BETWEEN -128 AND 255]) = len(byte_values)
    THEN unhex(coalesce(array_to_string([printf('%02x', v & 255) FOR v IN byte_values], ''), ''))
  END AS content
FROM (
  SELECT
    *,
    CASE WHEN json_valid(documentdata) AND regexp_full_match(
      regexp_replace(documentdata, '[ \t\r\n]', '', 'g'), '\[(-?\d+(,-?\d+)*)?\]'
    ) THEN TRY_CAST(regexp_extract_all(documentdata, '-?\d+') AS BIGINT[]) END AS byte_values
  FROM current_tenancy_documents
)
