-- The stored sentiment table without exact repeats.
SELECT DISTINCT * FROM social_sentiments
