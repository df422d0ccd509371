SELECT sid, count(DISTINCT pid) AS profiles
FROM usage WHERE sid IS NOT NULL GROUP BY sid HAVING profiles > 1
