SELECT
    id,
    postal,
    CASE WHEN regexp_full_match(postal, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(postal AS DOUBLE)) THEN try_cast(postal AS DOUBLE) END AS postal_number,
    postal IS NOT NULL AND postal_number IS NULL AS failed
FROM resale_train
