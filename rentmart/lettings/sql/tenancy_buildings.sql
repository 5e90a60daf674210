SELECT t.id AS tenancyid, a.buildingid
FROM current_tenants t
LEFT JOIN current_apartments a ON a.id = t.apartmentid
