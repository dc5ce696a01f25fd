-- Each landed payment line that isn't blank, and its object if it is valid JSON.
SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS j
FROM landing_transactions
WHERE regexp_matches(line_text, '\S')
