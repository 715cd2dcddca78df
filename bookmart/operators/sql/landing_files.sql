-- One row per staged file: stage, upload time, UTF-8 size with line feeds, and line count.
SELECT file_name, min(stage) AS stage, CAST(min(modified_at) AS TIMESTAMP) AS modified_at,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes, CAST(count(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM staged_lines)
GROUP BY file_name
