-- uses: first_arrivals, stored
SELECT * FROM first_arrivals ANTI JOIN stored USING (city, timestamp)
