-- Member revenue rows with the season named by the season code's last character.
SELECT *, CASE right(order_season, 1) WHEN '1' THEN 'spring' WHEN '2' THEN 'summer'
                                      WHEN '3' THEN 'fall' WHEN '4' THEN 'winter' END AS season
FROM member_revenue
