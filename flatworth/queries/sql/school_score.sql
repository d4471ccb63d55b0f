SELECT
    id,
    any_value(z) FILTER (column_name = 'pri_sch_nearest_distance') AS z_distance,
    any_value(z) FILTER (column_name = 'cutoff_point') AS z_cutoff,
    any_value(z) FILTER (column_name = 'vacancy') AS z_vacancy,
    any_value(z) FILTER (column_name = 'pri_sch_affiliation') AS z_affiliation,
    z_cutoff + z_vacancy + z_affiliation - z_distance AS school_score
FROM (SELECT *, (x - mean) / scale AS z FROM numbers JOIN train_scales USING (column_name) WHERE dataset = 'test')
GROUP BY id
