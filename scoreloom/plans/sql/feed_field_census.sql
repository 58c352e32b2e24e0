-- uses: accepted_records
WITH fields AS (
    SELECT feed, fetched_at, unnest(json_keys(record)) AS field,
           unnest(json_type(record, '$.*')) AS kind
    FROM accepted_records)
SELECT feed, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(fetched_at) AS first_fetched_at
FROM fields GROUP BY 1, 2, 3
