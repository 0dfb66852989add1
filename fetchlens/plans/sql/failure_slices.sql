WITH tried AS (FROM ${attempts}),
slices AS (
    SELECT provider_id, account_id, initiator, attempt_date,
           count(*) AS attempts,
           count(*) FILTER (setback) AS troubled,
           4 - bit_count(grouping(provider_id, account_id, initiator, attempt_date)) AS fixed,
           (SELECT count(*) FROM tried) AS all_attempts,
           (SELECT count(*) FROM tried WHERE setback) AS all_troubled
    FROM tried
    GROUP BY CUBE (provider_id, account_id, initiator, attempt_date)),
standouts AS (
    FROM slices
    WHERE fixed BETWEEN 1 AND 3
      AND fixed = list_count([provider_id, account_id, initiator, attempt_date::VARCHAR])
      AND attempts >= 20 AND troubled > 0
      AND troubled * all_attempts >= 2 * all_troubled * attempts)
SELECT provider_id, account_id, initiator, attempt_date, attempts, troubled,
       (troubled / attempts) / (all_troubled / all_attempts) AS lift
FROM standouts s
WHERE NOT EXISTS (
    FROM standouts wider
    WHERE wider.fixed < s.fixed
      AND (wider.provider_id IS NULL OR wider.provider_id = s.provider_id)
      AND (wider.account_id IS NULL OR wider.account_id = s.account_id)
      AND (wider.initiator IS NULL OR wider.initiator = s.initiator)
      AND (wider.attempt_date IS NULL OR wider.attempt_date = s.attempt_date))
