-- uses: macro_changes
SELECT month_end,
    max(lag_level::DOUBLE) FILTER (series_id = 'FEDFUNDS') AS lag_level_fedfunds,
    max(lag_level::DOUBLE) FILTER (series_id = 'CPIAUCSL') AS lag_level_cpiaucsl,
    max(lag_level::DOUBLE) FILTER (series_id = 'UNRATE') AS lag_level_unrate,
    max(lag_level::DOUBLE) FILTER (series_id = 'GS10') AS lag_level_gs10,
    max(lag_level::DOUBLE) FILTER (series_id = 'INDPRO') AS lag_level_indpro,
    max(lag_level::DOUBLE) FILTER (series_id = 'PAYEMS') AS lag_level_payems,
    max(lag_level::DOUBLE) FILTER (series_id = 'M2SL') AS lag_level_m2sl,
    max(lag_difference::DOUBLE) FILTER (series_id = 'FEDFUNDS') AS lag_change_fedfunds,
    max(lag_log_growth) FILTER (series_id = 'CPIAUCSL') AS lag_change_cpiaucsl,
    max(lag_difference::DOUBLE) FILTER (series_id = 'UNRATE') AS lag_change_unrate,
    max(lag_difference::DOUBLE) FILTER (series_id = 'GS10') AS lag_change_gs10,
    max(lag_log_growth) FILTER (series_id = 'INDPRO') AS lag_change_indpro,
    max(lag_log_growth) FILTER (series_id = 'PAYEMS') AS lag_change_payems,
    max(lag_log_growth) FILTER (series_id = 'M2SL') AS lag_change_m2sl
FROM macro_changes
GROUP BY month_end
