[UNPACK({
    column_name: regexp_extract(alias(count(COLUMNS(*))), '(\w+)\W+$', 1),
    row_cnt: count(*),
    null_cells: count(*) - count(COLUMNS(*)),
    empty_cells: count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
    nan_cells: count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL))
})]
