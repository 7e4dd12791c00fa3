-- @include star
SELECT 'raw' AS stage, info.venue AS venue, info.city AS city, count(*) AS matches
FROM match_docs GROUP BY info.venue, info.city
UNION ALL
SELECT 'clean' AS stage, venue, city, count(*) AS matches FROM cmd GROUP BY venue, city
