-- The gauge samples, with null for non-finite values.
SELECT * REPLACE (
    make_timestamp(epoch_us(sample_ts)) AS sample_ts,
    CASE WHEN isfinite(sample_value) THEN sample_value END AS sample_value
)
FROM gauge_samples
