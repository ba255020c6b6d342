abs(last_update_time - epoch(statis_date)) / 86400
