SELECT ledger_id, txn_key, card_code, business_date, trans_type, doc_kind, doc_entry, amount
FROM ${billable_lines}
