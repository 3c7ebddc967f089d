-- Every element of the raw files, decoded; a file that is no array is one element numbered -1.
WITH files AS (
    SELECT file_name, make_timestamp(epoch_us(written_at)) AS written_at,
        CASE WHEN json_type(try_cast(file_text AS JSON)) = 'ARRAY'
            THEN json_extract(try_cast(file_text AS JSON), '$[*]') END AS elements
    FROM raw_files
), payloads AS (
    SELECT file_name, written_at, unnest(range(len(elements)))::INT AS element_no,
        unnest(elements)::VARCHAR AS payload
    FROM files
    UNION ALL
    SELECT file_name, written_at, -1, NULL FROM files WHERE elements IS NULL
)
SELECT * FROM {{decoded_payloads}}
