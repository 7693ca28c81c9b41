-- uses: current_documents
WITH parts AS (
    SELECT DISTINCT part_number,
           array_to_string(regexp_extract_all(lower(part_number), '[\p{L}\p{N}]+'), ' ') AS code
    FROM current_documents
    WHERE category = 'Spare_Parts' AND part_number IS NOT NULL
), notes AS (
    SELECT doc_id, equipment_id, doc_date, ' ' || array_to_string(terms, ' ') || ' ' AS words
    FROM current_documents
    WHERE category = 'Field_Note'
)
SELECT part_number, count(doc_id) AS note_count, count(DISTINCT equipment_id) AS asset_count,
       max(doc_date) AS last_noted
FROM parts LEFT JOIN notes ON code != '' AND contains(words, ' ' || code || ' ')
GROUP BY part_number
