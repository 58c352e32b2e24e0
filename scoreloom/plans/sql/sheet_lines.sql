WITH lines AS (
    SELECT upload_id, uploaded_at, sheet, generate_subscripts(texts, 1)::INTEGER AS line_no,
           unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM sheet_uploads))
SELECT upload_id, uploaded_at, sheet, line_no,
       [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM lines WHERE line_no > 1 AND line <> ''
