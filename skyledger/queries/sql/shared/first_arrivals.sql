-- uses: typed
SELECT * FROM typed WHERE complete
QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY arrival) = 1
