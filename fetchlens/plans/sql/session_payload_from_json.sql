WITH arrays AS (
    SELECT export_id, CASE WHEN json_valid(raw_json) THEN raw_json -> '$[*]' END AS items
    FROM session_exports),
items AS (
    SELECT export_id, generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS item
    FROM arrays),
parsed AS (
    SELECT *,
           item ->> 'account_id' AS account_id,
           [try_cast(text AS BIGINT)
            FOR text IN json_extract_string(item, ['sessions', 'active_sessions'])
            IF regexp_full_match(text, '\s*[+-]?\d+\s*')] AS counts,
           [printf('%.1f', try_cast(text AS DOUBLE))::DOUBLE
            FOR text IN json_extract_string(item, [
                'avg_hours', 'p50_hours', 'min_hours', 'max_hours',
                'avg_fetch_attempts', 'avg_successful_fetches'])
            IF isfinite(try_cast(text AS DOUBLE))] AS m
    FROM items)
SELECT export_id, pos, item ->> 'user_id' AS uid, account_id AS aid, item ->> 'provider_name' AS pn,
       counts[1] AS n, counts[2] > 0 AS active, m[1] AS avg, m[2] AS p50, m[3] AS min, m[4] AS max,
       m[5] AS avg_attempts, m[6] AS avg_successes, seg
FROM parsed
LEFT JOIN (WITH attempt_events AS (FROM parsed) FROM ${account_segments}) USING (account_id)
WHERE list_has_all(json_keys(item), ['user_id', 'account_id', 'provider_name'])
  AND len(counts) = 2 AND len(m) = 6
