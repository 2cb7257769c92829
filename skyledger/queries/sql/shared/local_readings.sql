-- uses: valid, places
SELECT valid.*, ((hour(timestamp) + floor(longitude / 15 + 0.5)::INT + 24) % 24)::INT AS local_hour
FROM valid JOIN places USING (city)
