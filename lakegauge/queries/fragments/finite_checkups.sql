SELECT * REPLACE (
    if(isfinite(height_cm), height_cm, NULL) AS height_cm,
    if(isfinite(weight_kg), weight_kg, NULL) AS weight_kg,
    if(isfinite(glucose), glucose, NULL) AS glucose
)
FROM checkups_d
