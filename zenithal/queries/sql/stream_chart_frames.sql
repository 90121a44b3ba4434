SELECT * EXCLUDE (day_no)
FROM validate_requests
LEFT JOIN chart_centres USING (request_id)
LEFT JOIN earth_positions USING (request_id)
