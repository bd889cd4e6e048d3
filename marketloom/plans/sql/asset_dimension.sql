SELECT (row_number() OVER (ORDER BY listing_id))::INT AS asset_key, symbol, asset_name, asset_type
FROM asset_listings
WHERE listing_id IN (SELECT min(listing_id) FROM asset_listings GROUP BY symbol)
