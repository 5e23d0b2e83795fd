-- The POS rows that are trade, repeats included.
SELECT * FROM ${pos_rows} WHERE ineligible IS NULL
