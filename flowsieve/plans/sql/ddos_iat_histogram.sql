WITH ranged AS (
    SELECT file_name, x[3] AS value, min(x[3]) OVER w AS low, max(x[3]) OVER w AS high
    FROM classified_captures WHERE is_alert AND isfinite(x[3])
    WINDOW w AS (PARTITION BY file_name)
), binned AS (
    SELECT file_name,
        coalesce(nullif(high - low, 0), nullif(abs(low), 0), 1) AS span,
        pow(10, round(log10(span)) - 1) AS guess,
        CASE WHEN ceil(span / guess) > 10 THEN guess * 10 ELSE guess END AS coarse,
        CASE WHEN span / (coarse / 5) <= 10 THEN coarse / 5 ELSE coarse END AS finer,
        CASE WHEN span / (finer / 2) <= 10 THEN finer / 2 ELSE finer END AS step,
        floor(low / step) * step AS origin,
        greatest(ceil(high / step) - floor(low / step), 1) AS n_bins,
        CAST(least(floor((value - origin) / step), n_bins - 1) AS INT) AS bin_no
    FROM ranged
)
SELECT file_name, bin_no, origin + bin_no * step AS bin_start,
    origin + (bin_no + 1) * step AS bin_end, count(*) AS n_flagged
FROM binned GROUP BY ALL
