WITH ranks AS (
    SELECT *, (dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(category, 'nan')) - 1)::INT AS place
    FROM texts
)
SELECT * FROM (
    PIVOT ranks ON column_name IN (
        'town', 'flat_type', 'flat_model', 'planning_area', 'mrt_name'
    ) USING any_value(place) AS code GROUP BY dataset, id
)
