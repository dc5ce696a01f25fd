-- Each header, judged against its feed's first one.
-- uses: csv_headers
SELECT feed, header_text,
    CASE
        WHEN list_unique(list_transform(names, lambda name: lower(name))) < len(names) THEN 'clash'
        WHEN names = baseline THEN 'same'
        WHEN names[:len(baseline)] = baseline THEN 'extended'
        WHEN list_sort(names) = list_sort(baseline) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    file_count, record_count
FROM csv_headers
