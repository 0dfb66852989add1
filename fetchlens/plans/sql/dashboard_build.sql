SELECT 'all' AS scope, NULL::VARCHAR AS seg, daily_rows,
       (SELECT count(*) FROM ${session_payload}) AS session_rows,
       attempts, successes, success_pct
FROM ${overall_summary}
UNION ALL
SELECT 'segment', seg, NULL, NULL, attempts, NULL, NULL
FROM ${segment_totals}
