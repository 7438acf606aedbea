-- The stamped records `taken` as log rows, or none if one of them is invalid.
SELECT * EXCLUDE (record_no, faulty_fields) FROM taken
WHERE NOT EXISTS (FROM taken WHERE faulty_fields <> '')
