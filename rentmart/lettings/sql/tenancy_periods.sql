SELECT id, apartmentid, tenancyfrom, tenancyto
FROM current_tenants
WHERE tenancyfrom IS NOT NULL AND (tenancyto IS NULL OR tenancyfrom <= tenancyto)
