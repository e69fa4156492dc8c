-- Each item of the duplicates sheet, with the first item of its list.
-- uses: parsed_worklists
SELECT row_no, generate_subscripts(items, 1) - 1 AS item_no, items[1] AS target_id, unnest(items) AS current_id
FROM parsed_worklists WHERE sheet = 'duplicates'
