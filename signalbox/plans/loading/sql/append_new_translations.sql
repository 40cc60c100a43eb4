SELECT t.*
FROM valid_translations t
JOIN offered_rows o ON o.table_name = 'translations' AND o.row_id = t.row_id
QUALIFY t.delivery_no <> 1
    AND row_number() OVER (PARTITION BY o.identity ORDER BY t.delivery_no <> 1, t.row_id) = 1
