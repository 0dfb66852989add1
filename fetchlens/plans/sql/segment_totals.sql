SELECT seg, sum(a)::BIGINT AS attempts
FROM ${daily_payload}
GROUP BY seg
