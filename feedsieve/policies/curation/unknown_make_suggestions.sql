-- DuckDB measures edits in bytes. So each non-ASCII character of the catalogue is first given a
-- capital letter, which folded names do not use, and all other non-ASCII characters share 'Z'.
WITH spellings AS (
    SELECT vehicle_make AS spelling, count(*) AS records FROM policy_records
    WHERE trim(vehicle_make, ' ') <> ''
    GROUP BY ALL
    UNION ALL
    SELECT make_name, NULL FROM vehicle_makes
), accents AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(make_name, '[^\x00-\x7f]')) AS letter FROM vehicle_makes)
), folded AS MATERIALIZED (
    SELECT *, regexp_replace(translate(
        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        (SELECT letters FROM accents), 'ABCDEFGHIJKLMNOPQRSTUVWXY'), '[^\x00-\x7f]', 'Z', 'g')
            AS name
    FROM spellings
), nearest AS (
    SELECT DISTINCT ON (typed.spelling) typed.spelling AS vehicle_make, typed.records,
        known.spelling AS suggestion, levenshtein(typed.name, known.name)::INTEGER AS edits
    FROM (FROM folded WHERE records IS NOT NULL) AS typed
    LEFT JOIN (FROM folded WHERE records IS NULL) AS known
        ON levenshtein(typed.name, known.name) <= 2
    ORDER BY edits, suggestion
)
FROM nearest WHERE edits IS DISTINCT FROM 0
