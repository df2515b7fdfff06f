-- Campaigns with untrustworthy dates and their issues in a fixed order.
SELECT id, name, type, issues FROM (
    SELECT id, name, type, list_filter([
        CASE WHEN start IS NULL OR stop IS NULL THEN 'no_regular_period' END,
        CASE WHEN (start IS NULL AND start_premium IS NULL) OR (stop IS NULL AND stop_premium IS NULL)
             THEN 'no_period' END,
        CASE WHEN coalesce(greatest(stop, stop_premium) < least(start, start_premium), false)
             THEN 'stop_before_start' END,
        CASE WHEN coalesce(start_premium > start, false) THEN 'premium_after_start' END,
        CASE WHEN coalesce(stop_premium > stop, false) THEN 'premium_after_stop' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM campaigns
) c
WHERE len(issues) > 0
