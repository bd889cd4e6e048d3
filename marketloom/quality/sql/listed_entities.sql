-- What is listed, for each source.
SELECT unnest(['yahoo', 'tiingo']) AS source, symbol AS entity FROM asset_listings
UNION
SELECT 'fred', series_id FROM series_listings
