-- Each CSV record as a list of fields, beside its file's sanitised header names.
-- uses: csv_archive
SELECT feed, file_name, landed_on, header_text,
    string_split(translate(header_text, ' ()"', '_'), delimiter) AS names,
    list_transform(
        regexp_extract_all(
            record_text || delimiter,
            '(?s)("(?:[^"\\]|\\.)*"|[^' || delimiter || ']*)' || delimiter,
            1
        ),
        lambda field: nullif(
            if(field LIKE '"%', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), ''
        )
    ) AS f
FROM csv_archive
WHERE record_text <> ''
