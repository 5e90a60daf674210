SELECT
  id, buildingname AS building_name, buildingnumber AS building_number,
  physicaladdress AS physical_address, paybillnumber AS paybill_number
FROM current_buildings
