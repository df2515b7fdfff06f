-- Count, mean, sample deviation, min, exact discrete quartiles and max of three listing columns.
WITH j AS (
    SELECT CAST(cv.sale_price AS DOUBLE) AS sale_price, CAST(v.retail_price AS DOUBLE) AS retail_price,
           CAST(cv.stock_total AS DOUBLE) AS stock_total
    FROM campaign_variants cv
    JOIN campaigns c ON cv.campaign_id = c.id
    JOIN variants v ON cv.variant_id = v.id
), s AS (
    SELECT count(sale_price) AS c1, avg(sale_price) AS m1, stddev_samp(sale_price) AS d1, min(sale_price) AS lo1,
           quantile_disc(sale_price, 0.25) AS a1, quantile_disc(sale_price, 0.5) AS b1,
           quantile_disc(sale_price, 0.75) AS e1, max(sale_price) AS hi1,
           count(retail_price) AS c2, avg(retail_price) AS m2, stddev_samp(retail_price) AS d2,
           min(retail_price) AS lo2, quantile_disc(retail_price, 0.25) AS a2, quantile_disc(retail_price, 0.5) AS b2,
           quantile_disc(retail_price, 0.75) AS e2, max(retail_price) AS hi2,
           count(stock_total) AS c3, avg(stock_total) AS m3, stddev_samp(stock_total) AS d3,
           min(stock_total) AS lo3, quantile_disc(stock_total, 0.25) AS a3, quantile_disc(stock_total, 0.5) AS b3,
           quantile_disc(stock_total, 0.75) AS e3, max(stock_total) AS hi3
    FROM j
)
SELECT 'count' AS statistic, CAST(c1 AS DOUBLE) AS sale_price, CAST(c2 AS DOUBLE) AS retail_price,
       CAST(c3 AS DOUBLE) AS stock_total FROM s
UNION ALL SELECT 'mean', m1, m2, m3 FROM s
UNION ALL SELECT 'stddev', d1, d2, d3 FROM s
UNION ALL SELECT 'min', lo1, lo2, lo3 FROM s
UNION ALL SELECT '25%', a1, a2, a3 FROM s
UNION ALL SELECT '50%', b1, b2, b3 FROM s
UNION ALL SELECT '75%', e1, e2, e3 FROM s
UNION ALL SELECT 'max', hi1, hi2, hi3 FROM s
