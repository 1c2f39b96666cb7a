-- The written reviews that match a checked id and its expected label.
SELECT * FROM reviews WHERE (id = 10272934 AND label = 0) OR (id = 8112052 AND label = 1)
