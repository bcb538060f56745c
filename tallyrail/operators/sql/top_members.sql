-- Adds the member names and values of `body` to the rows of `bodies`, last member first.
-- A string becomes 's' and its content, and a number its literal and 's', so no digit is lost.
SELECT * EXCLUDE (tagged), tagged IS NOT NULL AS is_object,
    list_reverse(json_keys(tagged)) AS top_names,
    list_reverse(json_extract_string(tagged, '$.*')) AS top_values
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN regexp_replace(body, '"((?:[^"\\]|\\.)*)"|(-?[0-9][-+.0-9eE]*)', '"\2s\1"', 'g') END AS tagged
    FROM bodies
)
