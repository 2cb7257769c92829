-- uses: inserted
SELECT *, timestamp::DATE AS date, temperature_c::DECIMAL(28, 9) AS exact_c,
       (temperature_c::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_c
FROM (
    SELECT city, timestamp, temperature_c, false AS is_new FROM stored WHERE anomaly_flag = 0
    UNION ALL
    SELECT city, timestamp, temperature_c, true FROM inserted WHERE NOT implausible
)
