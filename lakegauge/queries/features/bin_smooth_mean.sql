SELECT check_id, clinic_id, avg(glucose) OVER (PARTITION BY ${glucose_bin}) AS glucose_smooth
FROM (${finite_checkups})
