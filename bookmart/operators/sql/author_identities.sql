-- Authors with their spellings merged; a piece 'Jr.' is first glued to the name before it.
WITH
pieces AS (
  SELECT book_id, [p FOR p IN [trim(regexp_replace(x, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')
                               FOR x IN string_split(authors, ',')] IF p <> ''] AS p
  FROM book_records WHERE authors IS NOT NULL),
glued AS (  -- names start at a mark; 'Jr.' has none unless it comes first
  SELECT book_id, string_split(array_to_string([CASE WHEN lower(x) = 'jr.' AND i > 1 THEN ', ' || x ELSE chr(1) || x END FOR x, i IN p], ''), chr(1))[2:] AS names
  FROM pieces),
pairs AS (SELECT DISTINCT book_id, unnest(names) AS spelling FROM glued),
counted AS (SELECT spelling, upper(replace(spelling, 'ß', 'SS')) AS identity, count(book_id) AS n FROM pairs GROUP BY ALL),
best AS (SELECT identity, spelling AS author_name FROM counted QUALIFY row_number() OVER (PARTITION BY identity ORDER BY n DESC, spelling) = 1)
SELECT author_name, CAST(count(DISTINCT spelling) AS BIGINT) AS spellings, CAST(count(DISTINCT book_id) AS BIGINT) AS books
FROM pairs JOIN counted USING (spelling) JOIN best USING (identity) GROUP BY author_name
