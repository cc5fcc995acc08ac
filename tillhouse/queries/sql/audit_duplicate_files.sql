SELECT * FROM (SELECT sha256, count(file_id) AS total FROM bronze_arquivos GROUP BY ALL)
WHERE total >= 2
