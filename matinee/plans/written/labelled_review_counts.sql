-- The number of written reviews with each label.
SELECT label, CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' END AS sentiment,
    count(*) AS n
FROM reviews
GROUP BY label
