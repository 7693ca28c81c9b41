-- uses: search_index, current_documents
-- What each term of each document adds to its BM25 score.
SELECT term, doc_id,
       ln(1 + ((SELECT count(*) FROM current_documents) - doc_frequency + 0.5)::DOUBLE
              / (doc_frequency + 0.5))
       * 2.2 * term_count
       / (term_count
          + 1.2 * (0.25 + 0.75 * doc_length / (SELECT avg(len(terms)) FROM current_documents)))
       AS weight
FROM search_index
