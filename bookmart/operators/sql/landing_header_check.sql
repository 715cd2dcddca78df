-- Each staged file's first line, checked against the bronze header.
WITH first AS (SELECT DISTINCT ON (file_name) file_name, line FROM staged_lines WHERE line_no = 1),
nobom AS (
  SELECT file_name, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS x FROM first),
h AS (SELECT *, CASE WHEN ends_with(x, chr(13)) THEN left(x, length(x) - 1) ELSE x END AS header FROM nobom)
SELECT file_name, header,
       header = 'row_index,book_id,authors,original_publication_year,title,language_code,average_rating,image_url,description'
         AS header_ok,
       starts_with(line, chr(65279)) AS has_bom, ends_with(line, chr(13)) AS crlf
FROM h
