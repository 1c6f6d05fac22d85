-- Message bodies forwarded unchanged.
SELECT body AS value FROM bike_feed
