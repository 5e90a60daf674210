SELECT
  id, tenantid AS tenant_id, water, electricity, garbage, otherfees AS "others",
  buildingname AS building_name, apartmentno AS apartment_no, idnumber AS id_number, status
FROM current_utility_bills
