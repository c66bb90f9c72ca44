-- distinct species list entries in first-seen order
WITH l AS (SELECT path, g.i AS line_no, replace(string_split(content, chr(10))[g.i], chr(9), '') AS entry
           FROM run_files, range(2, 100000) g(i)
           WHERE NOT is_dir AND ends_with(path, '/sld_list.in') AND g.i <= len(string_split(content, chr(10)))),
f AS (SELECT path, entry, min(line_no) AS first_line FROM l WHERE entry <> '' GROUP BY ALL)
SELECT path, entry, first_line, CAST(row_number() OVER (PARTITION BY path ORDER BY first_line) AS INT) AS position FROM f
