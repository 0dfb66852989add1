SELECT row_number() OVER (
           ORDER BY sessions DESC, user_id, account_id NULLS FIRST, provider_name NULLS FIRST)
           AS place,
       *
FROM ${session_stats}
QUALIFY place <= 100000
