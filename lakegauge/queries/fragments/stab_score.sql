coalesce(2 / (1 + exp(stddev_rows / nullif(mean_rows, 0))), 0)
