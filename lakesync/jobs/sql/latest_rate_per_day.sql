-- The newest rate row per code and day.
SELECT code, CAST(updatetime AS DATE) AS rate_day, name, updatetime, ratecn FROM rate_history
QUALIFY row_number() OVER (PARTITION BY code, CAST(updatetime AS DATE) ORDER BY updatetime DESC) = 1
