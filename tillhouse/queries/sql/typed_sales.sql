-- with: backlog, cleaning, rules, files
SELECT * EXCLUDE (received_at) FROM candidates
