SELECT id, if(COLUMNS(* EXCLUDE id) = 'Y', 1, 0)
FROM (SELECT id, residential, commercial, market_hawker, multistorey_carpark, precinct_pavilion FROM resale_train)
