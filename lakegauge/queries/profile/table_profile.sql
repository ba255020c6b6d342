SELECT 'default' AS project_name, *, DATE '2024-03-02' AS statis_date FROM (${default_profile})
