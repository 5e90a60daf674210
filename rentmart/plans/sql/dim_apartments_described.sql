SELECT
  a.id AS apartment_id, buildingid AS building_id, buildingname AS building_name,
  physicaladdress AS physical_address, apartmenttypeid AS apartment_type_id,
  description AS apartment_type, floorno AS floor, apartmentnumber AS apartment_number,
  monthlyrent AS monthly_rent, deposit
FROM current_apartments a
LEFT JOIN current_buildings b ON b.id = a.buildingid
LEFT JOIN current_apartment_types k ON k.id = a.apartmenttypeid
