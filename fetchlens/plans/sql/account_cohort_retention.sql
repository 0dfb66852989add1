WITH weeks AS (
    SELECT DISTINCT account_id, seg, week_start,
           min(week_start) OVER (PARTITION BY account_id) AS cohort_week
    FROM ${attempts} JOIN ${account_segments} USING (account_id)
    WHERE succeeded AND created_at IS NOT NULL),
grid AS (
    SELECT seg, cohort_week,
           unnest(range(((SELECT max(week_start) FROM weeks) - cohort_week) // 7 + 1))::INT
               AS weeks_later,
           count(DISTINCT account_id) AS cohort_accounts
    FROM weeks
    GROUP BY seg, cohort_week)
SELECT g.*, count(account_id) AS active_accounts, active_accounts / cohort_accounts AS retention
FROM grid g
LEFT JOIN weeks w
  ON w.seg = g.seg AND w.cohort_week = g.cohort_week
 AND w.week_start = g.cohort_week + 7 * weeks_later
GROUP BY g.seg, g.cohort_week, weeks_later, cohort_accounts
