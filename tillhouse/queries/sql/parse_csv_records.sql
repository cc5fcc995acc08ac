-- with: uploads, parsing
SELECT * FROM parsed
