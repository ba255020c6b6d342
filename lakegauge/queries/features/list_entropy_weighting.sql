SELECT vec_id, terms,
       if(list_count(terms) = len(terms), coalesce(list_sum(terms), 0), NULL) AS weighted_total
FROM (
    SELECT vec_id, [if(isfinite(x), x::DOUBLE * weights[i], NULL) FOR x, i IN embedding] AS terms
    FROM embeddings, (SELECT list(weight ORDER BY position) AS weights FROM (${position_weights}))
)
