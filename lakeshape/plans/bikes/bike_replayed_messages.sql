-- Offsets delivered more than once.
SELECT seq, COUNT(*) AS deliveries FROM bike_feed GROUP BY seq HAVING COUNT(*) >= 2
