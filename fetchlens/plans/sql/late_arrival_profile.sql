WITH timed AS (SELECT DISTINCT * FROM attempt_events WHERE created_at IS NOT NULL),
lags AS (
    SELECT created_at::DATE AS event_date,
           date_sub('second', created_at, loaded_at) AS seconds,
           EXISTS (FROM timed rival
                   WHERE rival.thread_id = e.thread_id
                     AND rival.created_at > e.created_at AND rival.loaded_at < e.loaded_at)
               AS is_overtaken
    FROM timed e)
SELECT event_date,
       count(*) AS event_count,
       list_sort(list(seconds))[(event_count + 1) // 2] AS p50_lag,
       list_sort(list(seconds))[(99 * event_count + 99) // 100] AS p99_lag,
       max(seconds) AS max_lag,
       count(*) FILTER (seconds > 3600) AS over_hour,
       count(*) FILTER (seconds > 86400) AS over_day,
       count(*) FILTER (is_overtaken) AS overtaken
FROM lags
GROUP BY event_date
