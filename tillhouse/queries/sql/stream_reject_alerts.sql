-- with: backlog, cleaning, rules
SELECT origem, timezone('UTC', received_at)::DATE AS received_day,
    count(*) AS records, count(reason) AS invalid, count(reason) / count(*) AS invalid_rate
FROM scaled
GROUP BY origem, received_day
HAVING count(*) >= 20 AND count(reason) * 10 > count(*)
