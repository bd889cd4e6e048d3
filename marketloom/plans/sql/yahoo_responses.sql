-- Every Yahoo request, whether its download is good, and the rows that it holds.
-- Prices go through text, which rounds their decimal digits exactly.
SELECT request_id, symbol, requested_at,
    [
        struct_pack(
            price_date := bar.bar_time::DATE,
            open := try_cast(bar.open::VARCHAR AS DECIMAL(18, 6)),
            high := try_cast(bar.high::VARCHAR AS DECIMAL(18, 6)),
            low := try_cast(bar.low::VARCHAR AS DECIMAL(18, 6)),
            close := try_cast(bar.close::VARCHAR AS DECIMAL(18, 6)),
            adjusted_close := try_cast(bar.adj_close::VARCHAR AS DECIMAL(18, 6)),
            volume := try_cast(trunc(bar.volume) AS BIGINT)
        )
        FOR bar IN bars IF bar.bar_time >= DATE '2000-01-01'
    ] AS figures,
    bars IS NOT NULL AND len([
        bar FOR bar IN bars IF bar.bar_time IS NULL OR try_cast(trunc(bar.volume) AS BIGINT) IS NULL
    ]) = 0 AS good,
    good AND row_number() OVER (
        PARTITION BY symbol, good ORDER BY requested_at DESC, request_id DESC
    ) = 1 AS loaded
FROM yahoo_downloads
