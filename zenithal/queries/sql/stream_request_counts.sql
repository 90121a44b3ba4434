SELECT date_trunc('hour', requested_at) AS hour_start, culture_id, count(*) AS n_requests,
       count(reject_reason) AS n_rejected,
       count(*) FILTER (received_at > requested_at + INTERVAL 10 MINUTE) AS n_late
FROM checked_places
WHERE request_id IS NOT NULL
GROUP BY ALL
