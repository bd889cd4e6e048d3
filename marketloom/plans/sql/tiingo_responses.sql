-- Every Tiingo request, whether its response is good, and the rows that it holds.
WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 THEN try_cast(body AS JSON) END AS document,
        json_extract(document, '$[*]') AS items
    FROM tiingo_payloads
), elements AS (
    SELECT request_id, unnest(items) AS element, generate_subscripts(items, 1) AS place FROM bodies
), fields AS (
    SELECT request_id, place,
        left(json_extract_string(element, '$.date'), 10) AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS price_date,
        try_cast(json_extract_string(element, '$.open') AS DECIMAL(18, 6)) AS open,
        try_cast(json_extract_string(element, '$.high') AS DECIMAL(18, 6)) AS high,
        try_cast(json_extract_string(element, '$.low') AS DECIMAL(18, 6)) AS low,
        try_cast(json_extract_string(element, '$.close') AS DECIMAL(18, 6)) AS close,
        try_cast(json_extract_string(element, '$.adjClose') AS DECIMAL(18, 6)) AS adjusted_close,
        try_cast(json_extract_string(element, '$.volume') AS BIGINT) AS volume,
        json_type(element, ['$.open', '$.high', '$.low', '$.close', '$.adjClose', '$.volume'])
            AS kinds,
        [open, high, low, close, adjusted_close, volume] AS numbers
    FROM elements
), verdicts AS (
    SELECT request_id,
        bool_and(price_date IS NOT NULL AND len([
            i FOR i IN range(1, 7)
            IF kinds[i] = 'NULL'
                OR (kinds[i] IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND numbers[i] IS NOT NULL)
        ]) = 6) AS sound,
        list(struct_pack(place, price_date, open, high, low, close, adjusted_close, volume))
            FILTER (price_date >= DATE '2000-01-01') AS figures
    FROM fields
    GROUP BY request_id
)
SELECT request_id, symbol, requested_at, figures,
    json_type(document) IS NOT DISTINCT FROM 'ARRAY' AND coalesce(sound, true) AS good,
    good AND row_number() OVER (
        PARTITION BY symbol, good ORDER BY requested_at DESC, request_id DESC
    ) = 1 AS loaded
FROM bodies LEFT JOIN verdicts USING (request_id)
