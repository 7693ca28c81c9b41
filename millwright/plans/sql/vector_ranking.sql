-- uses: current_documents, filtered_documents
WITH elements AS (
    SELECT request_id, doc_id,
           unnest(search_requests.embedding)::DOUBLE AS a,
           unnest(current_documents.embedding)::DOUBLE AS b
    FROM filtered_documents
    JOIN search_requests USING (request_id)
    JOIN current_documents USING (doc_id)
), compared AS (
    SELECT request_id, doc_id, sum(a * b) / sqrt(sum(a * a) * sum(b * b)) AS similarity
    FROM elements
    GROUP BY request_id, doc_id
    HAVING count(*) = 64 AND count(a * b) = 64
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(similarity, 6) DESC, doc_id)::INTEGER AS result_rank,
       doc_id, similarity
FROM compared
WHERE isfinite(similarity)
