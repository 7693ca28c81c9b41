-- uses: current_documents
-- The documents that pass each request's filter.
SELECT request_id, doc_id
FROM search_requests JOIN current_documents
  ON filter_attribute IS NULL OR filter_value = CASE filter_attribute
         WHEN 'category' THEN category WHEN 'equipment_type' THEN equipment_type
         WHEN 'equipment_id' THEN equipment_id WHEN 'author' THEN author
         WHEN 'severity' THEN severity END
