WITH pairs AS (
    SELECT account_id, provider_id,
           count(*) AS attempts, count(*) FILTER (NOT succeeded) AS unsuccessful
    FROM ${attempts}
    WHERE account_id IS NOT NULL
    GROUP BY ALL)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY unsuccessful DESC, provider_id))::INT
           AS place,
       provider_id, attempts, unsuccessful,
       (SELECT sum(o.attempts - o.unsuccessful) / sum(o.attempts)
        FROM pairs o
        WHERE o.provider_id = p.provider_id AND o.account_id <> p.account_id) AS others_success_rate
FROM pairs p
WHERE unsuccessful > 0
QUALIFY place <= 3
