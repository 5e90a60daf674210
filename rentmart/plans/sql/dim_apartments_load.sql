SELECT
  a.id, b.id AS building_id, floorno AS floor, apartmentnumber AS apartment_number,
  k.id AS apartment_type_id, monthlyrent AS monthly_rent, deposit,
  electricitymeterno AS electricity_meter_no, watermeterno AS water_meter_no
FROM current_apartments a
LEFT JOIN current_buildings b ON b.id = a.buildingid
LEFT JOIN current_apartment_types k ON k.id = a.apartmenttypeid
