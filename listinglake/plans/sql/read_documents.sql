SELECT doc_id, doc, updated_at FROM listing_docs
