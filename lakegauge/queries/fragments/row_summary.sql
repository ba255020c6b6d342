coalesce(sum(copies), 0)::BIGINT AS row_cnt, count(*) AS distinct_cnt,
coalesce(sum(copies * list_sum([UNPACK(if(COLUMNS(*)::VARCHAR <> '', 0, 1))])), 0)::BIGINT
    AS null_cnt
