WITH lengths AS (
  SELECT
    apartmenttypeid,
    coalesce(tenancyto <= until, false) AS has_ended,
    (CASE WHEN has_ended THEN tenancyto ELSE until END - tenancyfrom + 1)::INTEGER AS length_days
  FROM (SELECT *, (SELECT day FROM tenants_report) AS until FROM tenancy_periods) t
  LEFT JOIN current_apartments a ON a.id = t.apartmentid
  WHERE tenancyfrom <= until
),
steps AS (
  SELECT
    apartmenttypeid AS apartment_type_id,
    length_days,
    (
      SELECT count(*)
      FROM lengths o
      WHERE o.apartmenttypeid IS NOT DISTINCT FROM e.apartmenttypeid
        AND o.length_days >= e.length_days
    ) AS at_risk,
    count(*) AS ended
  FROM lengths e
  WHERE has_ended
  GROUP BY apartmenttypeid, length_days
)
SELECT
  *,
  product(1 - ended / at_risk) OVER (PARTITION BY apartment_type_id ORDER BY length_days)
    AS survival
FROM steps
