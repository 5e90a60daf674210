SELECT
  a.id AS tenant_id_a,
  b.id AS tenant_id_b,
  a.apartmentid AS apartment_id,
  greatest(a.tenancyfrom, b.tenancyfrom) AS overlap_from,
  least(a.tenancyto, b.tenancyto) AS overlap_to,
  (overlap_to - overlap_from + 1)::INTEGER AS overlap_days
FROM tenancy_periods a
JOIN tenancy_periods b ON a.apartmentid = b.apartmentid AND a.id < b.id
WHERE overlap_to IS NULL OR overlap_from <= overlap_to
