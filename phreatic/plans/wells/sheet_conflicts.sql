-- The worksheet rows that contradict their well's first row or repeat a tube number.
WITH cells AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM construction_sheet WHERE putnaam IS NOT NULL)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        x_coordinaat, y_coordinaat, kader_aanlevering, kwaliteitsnorminrichting, initiele_functie,
        maaiveld_stabiel, putstabiliteit, beschermconstructie, inrichtingsdatum, method_coordinatenbepaling,
        maaiveldpositie, method_maaiveldpositiebepaling))
), differing AS (
    SELECT putnaam, column_name, row_no FROM cells
    QUALIFY cell IS DISTINCT FROM first(cell) OVER (PARTITION BY putnaam, column_name ORDER BY row_no)
    UNION ALL
    SELECT putnaam, 'filternummer', row_no FROM construction_sheet
    WHERE putnaam IS NOT NULL AND filternummer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY putnaam, filternummer ORDER BY row_no) > 1
)
SELECT putnaam, column_name, count(*) AS differing_rows, min(row_no) AS first_row_no FROM differing GROUP BY ALL
