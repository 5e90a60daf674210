WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY tenancyid ORDER BY duedate, id) AS place
  FROM due_invoices
  WHERE tenancyid IS NOT NULL
),
streaks AS (
  SELECT
    *,
    place - max(CASE WHEN is_late THEN 0 ELSE place END)
      OVER (PARTITION BY tenancyid ORDER BY place) AS streak
  FROM numbered
)
SELECT
  tenancyid AS tenancy_id,
  count(*) AS invoices_due,
  count(*) FILTER (is_late) AS late_count,
  max(streak) AS longest_streak,
  arg_max(streak, place) AS latest_streak
FROM streaks
GROUP BY tenancyid
