-- What the fingerprint stand-in answers to each work order's description.
SELECT wo_id, description AS prompt,
       CASE WHEN description IS NULL THEN 'SKIPPED' WHEN length(description) > 500 THEN 'FAILED'
            ELSE 'DONE' END AS outcome,
       CASE WHEN outcome = 'DONE' THEN sha256(description) END AS completion
FROM work_orders
