-- The non-blank lines of the JSON feed; doc is null for a malformed one.
-- DuckDB also takes bare NaN and Infinity and trailing commas, none of which is JSON.
SELECT *,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^[ \t]*\{')
            AND NOT regexp_matches(
                regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
         THEN line_text::JSON END AS doc
FROM policy_json_lines
WHERE trim(line_text, ' ') <> ''
