SELECT *, coalesce((null_cells + empty_cells + nan_cells) / nullif(row_cnt, 0), 0) AS blank_ratio
FROM (${default_columns})
