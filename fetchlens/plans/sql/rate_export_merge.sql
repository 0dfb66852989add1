SELECT aid, pn, dt, ini, a, s, l, ca, f, b, seg, export_id,
       count(DISTINCT export_id) OVER (PARTITION BY aid, pn, dt, ini) AS versions
FROM ${daily_payload_from_json} JOIN rate_exports USING (export_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY aid, pn, dt, ini ORDER BY exported_at DESC, export_id DESC, pos DESC)
