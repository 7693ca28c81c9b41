-- uses: current_documents
SELECT term, doc_id, count(*) AS term_count, doc_length, last_updated
FROM (SELECT unnest(terms) AS term, doc_id, len(terms) AS doc_length, last_updated
      FROM current_documents)
GROUP BY ALL
