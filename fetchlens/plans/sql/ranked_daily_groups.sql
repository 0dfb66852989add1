SELECT row_number() OVER (
           ORDER BY success_pct DESC NULLS LAST, failed_pct DESC NULLS LAST, attempts DESC,
                    account_id NULLS FIRST, provider_name NULLS FIRST, attempt_date NULLS FIRST,
                    initiator NULLS FIRST) AS place,
       *
FROM ${daily_outcome_rates}
