-- The tracked companies.
SELECT company FROM symbols WHERE tracked
