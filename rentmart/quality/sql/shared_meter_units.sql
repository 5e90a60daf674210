WITH meters (meter_kind, meter_no, apartment_id, building_id) AS (
  SELECT 'electricity', lower(trim(electricitymeterno, ' ')), id, buildingid FROM current_apartments
  UNION ALL
  SELECT 'water', lower(trim(watermeterno, ' ')), id, buildingid FROM current_apartments
)
SELECT
  *,
  count(*) OVER meter AS unit_count,
  count(DISTINCT building_id) OVER meter AS building_count
FROM meters
WHERE meter_no != ''
WINDOW meter AS (PARTITION BY meter_kind, meter_no)
QUALIFY unit_count > 1
