SELECT m.*, median(n.passengers::DOUBLE) AS typical,
       CASE WHEN m.passengers > 2 * typical THEN 'spike' WHEN m.passengers < typical / 2 THEN 'drop' END AS anomaly
FROM passenger_months m JOIN passenger_months n USING (base_code, stopover_code)
WHERE abs(date_diff('month', m.month_start, n.month_start)) BETWEEN 1 AND 3
GROUP BY m.base_code, m.stopover_code, m.month_start, m.passengers HAVING count(*) >= 4 AND anomaly IS NOT NULL
