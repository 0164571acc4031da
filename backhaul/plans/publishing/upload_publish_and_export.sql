SELECT * FROM snapshot ORDER BY ALL NULLS LAST LIMIT 100
