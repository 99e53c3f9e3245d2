SELECT * EXCLUDE (file_name, record_no, record_text, fields, fits, outcome)
FROM (${_judged_records})
WHERE outcome = 'loaded'
