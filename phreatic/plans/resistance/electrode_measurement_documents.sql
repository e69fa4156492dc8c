-- The complete electrode measurements per dossier and date, with their last calculation.
WITH measured AS (
    SELECT bro_id, event_date, first(gem ORDER BY change_id) AS head,
           list({'value': gem.value, 'unit': gem.unit, 'configuration': gem.configuration} ORDER BY change_id)
               AS measurements
    FROM change_log WHERE kind = 'FRD_GemMeasurement' AND event_date IS NOT NULL
    GROUP BY bro_id, event_date HAVING bool_and(gem.value || gem.unit || gem.configuration IS NOT NULL)
), calculated AS (
    SELECT DISTINCT ON (bro_id, event_date) bro_id, event_date, calculation AS c
    FROM change_log WHERE kind = 'FRD_GemCalculation' ORDER BY change_id DESC
)
SELECT bro_id, event_date AS measurement_date, head.measurement_operator_kvk, head.determination_procedure,
       head.evaluation_procedure, measurements, c AS calculation
FROM measured LEFT JOIN calculated USING (bro_id, event_date)
WHERE head.measurement_operator_kvk || head.determination_procedure || head.evaluation_procedure IS NOT NULL
  AND (c IS NULL
       OR c.calculation_operator_kvk || c.evaluation_procedure || c.element_count || c.calculated_values IS NOT NULL)
