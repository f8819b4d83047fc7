WITH file_lines AS (
    SELECT file_id, file_name[1] IN ('_', '.') AS hidden, [
        [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)]
        FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
        IF trim(line, ' ') <> ''
    ] AS lines
    FROM view_files
), headers AS (
    SELECT *, [lower(trim(name, ' ')) FOR name IN lines[1]] AS names,
        ['timestamp', 'user_id', 'platform', 'course_id', 'chapter_id'] AS wanted
    FROM file_lines
)
SELECT file_id,
    CASE WHEN hidden THEN 'hidden'
        WHEN len(lines) = 0 THEN 'empty'
        WHEN NOT list_has_any(names, wanted) THEN 'no_header'
        WHEN NOT list_has_all(names, wanted) THEN 'missing_columns'
        WHEN len(names) > 5 THEN 'extra_columns'
        WHEN names <> wanted THEN 'reordered'
        ELSE 'ok' END AS status,
    len(lines[2:]) AS data_lines,
    len([1 FOR line IN lines IF len(line) <> len(names)]) AS ragged_lines
FROM headers
