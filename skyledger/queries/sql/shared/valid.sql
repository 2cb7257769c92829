-- uses: stored
SELECT * FROM stored WHERE anomaly_flag = 0
