-- Each worksheet row as a tube, and whether it is complete.
SELECT row_no, putnaam, filternummer AS tube_number, buistype AS tube_type,
       drukdop AS artesian_well_cap_present, voorzien_van_zandvang AS sediment_sump_present,
       0::BIGINT AS number_of_geo_ohm_cables, diameter_bovenkantbuis AS tube_top_diameter, variable_diameter,
       buis_status AS tube_status, positie_bovenkantbuis AS tube_top_position,
       methode_bovenkantbuis AS tube_top_positioning_method, aanvulmaterial_buis AS tube_packing_material,
       materiaal_peilbuis AS tube_material, lijm AS glue, greatest(filterlengte, 0.5) AS screen_length,
       kousmateriaal AS sock_material, greatest(lengte_stijgbuisdeel, 0.5) AS plain_tube_part_length,
       nullif(zandvanglengte, 0) AS sediment_sump_length,
       filternummer || buistype || drukdop || voorzien_van_zandvang || buis_status || positie_bovenkantbuis
           || methode_bovenkantbuis || aanvulmaterial_buis || materiaal_peilbuis || lijm || kousmateriaal
           IS NOT NULL AS valid
FROM construction_sheet
