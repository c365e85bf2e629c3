-- Every export file by landing date and every listing batch of 100, with their records.
SELECT 'Raw/Local/CSV/' || dataset || '/' || strftime(landed_at AT TIME ZONE 'UTC', '%Y/%m/%d') || '/' || file_name AS path,
       count(*) AS records
FROM (SELECT 'Movies' AS dataset, file_name, landed_at FROM credit_lines
      UNION ALL SELECT 'Series', file_name, landed_at FROM series_lines)
GROUP BY ALL
UNION ALL
SELECT 'Raw/TMDB/JSON/' || genre_id || '/2024_12_31/batch_' || (seq // 100 + 1) || '.json', count(*)
FROM (SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY page, position) - 1 AS seq
      FROM {{_listing_rows}} WHERE genre_id IN (14, 878))
GROUP BY ALL
