WITH days AS (
  SELECT apartmentid, tenancyfrom AS day FROM tenancy_periods
  UNION
  SELECT apartmentid, tenancyto + 1 FROM tenancy_periods WHERE tenancyto IS NOT NULL
),
counted AS (
  SELECT d.apartmentid, d.day, count(p.id) AS running
  FROM days d
  LEFT JOIN tenancy_periods p
    ON p.apartmentid = d.apartmentid AND d.day BETWEEN p.tenancyfrom AND coalesce(p.tenancyto, d.day)
  GROUP BY 1, 2
),
crowded AS (
  SELECT
    c.*,
    (
      SELECT min(e.day) - 1 FROM counted e
      WHERE e.apartmentid = c.apartmentid AND e.day > c.day AND e.running < 2
    ) AS let_to
  FROM counted c
  WHERE running >= 2
)
SELECT
  apartmentid AS apartment_id,
  min(day) AS let_from,
  let_to,
  (let_to - min(day) + 1)::INTEGER AS let_days,
  max(running) AS most_tenancies
FROM crowded
GROUP BY apartmentid, let_to
