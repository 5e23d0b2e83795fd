-- Each request's earliest success, or else its latest failure.
SELECT *, count(*) OVER request AS attempts, count(error) OVER request AS failures
FROM (SELECT *, row_number() OVER (ORDER BY received_at, response_id) AS arrival FROM ${replies})
WINDOW request AS (PARTITION BY request_kind, request_key)
QUALIFY arrival = coalesce(min(arrival) FILTER (succeeded) OVER request, max(arrival) OVER request)
