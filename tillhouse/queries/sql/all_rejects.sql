-- with: backlog, cleaning, rules, files
SELECT * FROM rejects
