SELECT (row_number() OVER (ORDER BY listing_id))::INT AS macro_series_key,
    series_id, series_name, category, frequency
FROM series_listings
WHERE listing_id IN (SELECT min(listing_id) FROM series_listings GROUP BY series_id)
