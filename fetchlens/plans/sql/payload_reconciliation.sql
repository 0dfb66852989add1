WITH rebuilt AS (
    SELECT aid, pn, dt, ini,
           unnest(['success', 'login', 'captcha', 'failed', 'blocked']) AS outcome,
           unnest([s, l, ca, f, b]) AS n
    FROM ${daily_payload}),
compared AS (
    SELECT dt, r.outcome, coalesce(n, 0) AS rebuilt_n, count(event_id) AS true_n
    FROM rebuilt r
    LEFT JOIN ${attempts} a
      ON a.outcome = r.outcome
     AND account_id IS NOT DISTINCT FROM aid AND provider_name IS NOT DISTINCT FROM pn
     AND attempt_date IS NOT DISTINCT FROM dt AND initiator IS NOT DISTINCT FROM ini
    GROUP BY aid, pn, dt, ini, r.outcome, n)
SELECT dt AS attempt_date, outcome,
       sum(true_n)::BIGINT AS true_count,
       sum(rebuilt_n)::BIGINT AS rebuilt_count,
       count(*) FILTER (true_n <> rebuilt_n) AS groups_off
FROM compared
GROUP BY ALL
