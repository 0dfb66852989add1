WITH arrays AS (
    SELECT export_id, CASE WHEN json_valid(raw_json) THEN raw_json -> '$[*]' END AS items
    FROM rate_exports),
items AS (
    SELECT export_id, generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item
    FROM arrays),
parsed AS (
    SELECT *,
           item ->> 'account_id' AS account_id,
           CASE WHEN regexp_full_match(item ->> 'ATTEMPTS', '\s*[+-]?\d+\s*')
                THEN try_cast(item ->> 'ATTEMPTS' AS BIGINT) END AS a,
           [try_cast(json_extract_string(item, name) AS DOUBLE)
            FOR name IN ['SUCCESS', 'LOGIN_REQUESTED', 'CAPTCHA', 'FETCH_FAILED', 'AGENT_BLOCKED']]
               AS pcts
    FROM items),
accepted AS (
    FROM parsed
    QUALIFY bool_and(coalesce(
        list_has_all(json_keys(item), ['account_id', 'provider_name', 'attempt_date', 'initiator'])
        AND a IS NOT NULL AND len([pct FOR pct IN pcts IF isfinite(pct)]) = 5, false))
        OVER (PARTITION BY export_id)),
counted AS (SELECT *, [round_even(pct * a / 100, 0)::BIGINT FOR pct IN pcts] AS n FROM accepted)
SELECT export_id, pos, account_id AS aid, item ->> 'provider_name' AS pn,
       item ->> 'attempt_date' AS dt, item ->> 'initiator' AS ini,
       a, n[1] AS s, n[2] AS l, n[3] AS ca, n[4] AS f, n[5] AS b, seg
FROM counted
LEFT JOIN (WITH attempt_events AS (FROM accepted) FROM ${account_segments}) USING (account_id)
