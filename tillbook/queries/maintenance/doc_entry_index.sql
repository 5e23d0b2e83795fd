SELECT doc_kind, doc_num, min(doc_entry) AS doc_entry FROM erp_documents GROUP BY ALL
