SELECT
  meter_kind,
  lower(trim(meter, ' ')) AS meter_no,
  count(*) AS unit_count,
  count(DISTINCT buildingid) AS building_count,
  list(id ORDER BY id) AS apartment_ids
FROM (
  SELECT id, buildingid, 'electricity' AS meter_kind, electricitymeterno AS meter
  FROM current_apartments
  UNION ALL
  SELECT id, buildingid, 'water', watermeterno FROM current_apartments
)
WHERE trim(meter, ' ') != ''
GROUP BY meter_kind, meter_no
HAVING count(*) > 1
