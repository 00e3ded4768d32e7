SELECT * EXCLUDE (j) FROM {{scanned_payloads}}
