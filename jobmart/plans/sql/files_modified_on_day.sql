SELECT path, modification_time, length FROM landed_files
WHERE CAST(timezone('UTC', modification_time) AS DATE) = DATE '2024-03-05'
