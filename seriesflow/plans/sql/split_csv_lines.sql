-- Every non-empty line of every file, with its own fields and its file's header.
WITH files AS (
    SELECT file_id, station_id,
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM csv_files
), lines AS (
    SELECT file_id, station_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '( *(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^", ][^,]*)?),', 1) AS raw
    FROM lines
), split AS (
    SELECT * EXCLUDE (raw),
           CASE WHEN array_to_string(raw, ',') = line THEN list_transform(
               list_transform(raw, lambda f: trim(f, ' ')),
               lambda f: CASE WHEN f LIKE '"%"' THEN trim(replace(f[2:-2], '""', '"'), ' ') ELSE f END)
           END AS fields
    FROM cut
)
SELECT s.*, h.fields AS header, coalesce(len(s.fields) = len(h.fields), false) AS fits
FROM split s JOIN split h ON h.file_id = s.file_id AND h.n = 1
