SELECT doc_id, doc FROM (SELECT doc_id, doc FROM listing_docs d
WHERE NOT EXISTS (SELECT 1 FROM bronze_listings b WHERE b.id = d.doc_id)) n ORDER BY doc_id LIMIT 10000
