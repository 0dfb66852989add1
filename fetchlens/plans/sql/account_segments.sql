SELECT account_id,
       CASE WHEN account_id IS NOT NULL THEN coalesce(arg_min(seg, rule_no), 'customer_live') END
           AS seg,
       min(rule_no) AS rule_no
FROM (SELECT DISTINCT account_id FROM attempt_events)
LEFT JOIN segment_rules
  ON (match_kind = 'equals' AND account_id = match_text)
  OR (match_kind = 'contains' AND contains(lower(account_id), match_text))
GROUP BY account_id
