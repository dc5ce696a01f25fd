-- Each feed's distinct headers, beside the first one that it delivered.
-- uses: csv_archive
SELECT *, first(names) OVER (PARTITION BY feed ORDER BY first_file, header_text) AS baseline
FROM (
    SELECT feed, header_text, string_split(translate(header_text, ' ()"', '_'), delimiter) AS names,
        min((landed_on, file_name)) AS first_file,
        count(DISTINCT (landed_on, file_name)) AS file_count, count(*) AS record_count
    FROM csv_archive
    GROUP BY ALL
)
