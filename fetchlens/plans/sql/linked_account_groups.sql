WITH RECURSIVE
staff AS (SELECT DISTINCT account_id, user_id FROM attempt_events WHERE account_id IS NOT NULL),
reach(account_id, reached) AS (
    SELECT account_id, account_id FROM staff
    UNION
    SELECT reach.account_id, other.account_id
    FROM reach
    JOIN staff own ON own.account_id = reached
    JOIN staff other ON other.user_id = own.user_id)
SELECT reach.account_id,
       min(reached) AS group_id,
       count(DISTINCT reached) AS group_accounts,
       count(DISTINCT user_id) AS group_users,
       bool_or(seg = 'internal') AS touches_internal
FROM reach
JOIN staff ON staff.account_id = reached
JOIN ${account_segments} segments ON segments.account_id = reached
GROUP BY reach.account_id
