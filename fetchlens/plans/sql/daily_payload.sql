SELECT account_id AS aid, provider_name AS pn, attempt_date AS dt, initiator AS ini, attempts AS a,
       round_even(success_pct * attempts / 100, 0)::BIGINT AS s,
       round_even(login_pct * attempts / 100, 0)::BIGINT AS l,
       round_even(captcha_pct * attempts / 100, 0)::BIGINT AS ca,
       round_even(failed_pct * attempts / 100, 0)::BIGINT AS f,
       round_even(blocked_pct * attempts / 100, 0)::BIGINT AS b,
       seg
FROM ${daily_outcome_rates}
LEFT JOIN ${account_segments} USING (account_id)
