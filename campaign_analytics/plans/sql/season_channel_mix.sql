-- Revenue lines and distinct real campaigns per season and trimmed lower-cased subchannel.
SELECT season, lower(trim(subchannel)) AS subchannel_lc, count(*) AS lines,
       count(DISTINCT campaign_id) FILTER (WHERE campaign_id <> -1) AS campaigns
FROM @revenue_seasons@ r
GROUP BY 1, 2
