WITH matches AS (
    SELECT account_id, rule_no, seg
    FROM (SELECT DISTINCT account_id FROM attempt_events)
    JOIN segment_rules
      ON (match_kind = 'equals' AND account_id = match_text)
      OR (match_kind = 'contains' AND contains(lower(account_id), match_text))),
judged AS (
    SELECT account_id, matches.rule_no, matches.rule_no = today.rule_no AS decides,
           today.seg <> (SELECT coalesce(arg_min(seg, rule_no), 'customer_live') FROM matches AS other
                         WHERE other.account_id = matches.account_id
                           AND other.rule_no <> matches.rule_no) AS moves
    FROM matches JOIN ${account_segments} AS today USING (account_id)),
tried AS (
    SELECT account_id, count(*) AS attempts, count(*) FILTER (succeeded) AS successes
    FROM ${attempts} GROUP BY account_id)
SELECT rule_no, seg, count(account_id) AS matched_accounts,
       count(*) FILTER (decides) AS decided_accounts, count(*) FILTER (moves) AS moved_accounts,
       coalesce(sum(attempts) FILTER (moves), 0)::BIGINT AS moved_attempts,
       coalesce(sum(successes) FILTER (moves), 0)::BIGINT AS moved_successes
FROM segment_rules LEFT JOIN judged USING (rule_no) LEFT JOIN tried USING (account_id)
GROUP BY rule_no, seg
