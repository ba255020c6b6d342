SELECT check_id, ${glucose_bin} AS glucose_bin, min(glucose) OVER alike AS bin_min,
       median(glucose) OVER alike AS bin_median, max(glucose) OVER alike AS bin_max
FROM (${finite_checkups})
WINDOW alike AS (PARTITION BY glucose_bin)
