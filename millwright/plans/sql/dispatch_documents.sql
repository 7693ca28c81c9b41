-- uses: fleet_health, current_documents
SELECT asset.equipment_id, category, count(*) OVER shelf AS doc_count, doc_id, title, last_updated
FROM fleet_health AS asset JOIN current_documents AS doc
  ON category = 'Field_Note' AND doc.equipment_id = asset.equipment_id
  OR category IN ('Machine_Manual', 'Safety_Bulletin', 'Spare_Parts')
     AND doc.equipment_type = asset.equipment_type
WHERE status IN ('CRITICAL', 'WARNING', 'OFFLINE')
WINDOW shelf AS (PARTITION BY asset.equipment_id, category)
QUALIFY row_number() OVER (shelf ORDER BY last_updated DESC, doc_id) = 1
