SELECT * FROM (${merged}) WHERE status <> 'kept'
