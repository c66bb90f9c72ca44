-- sectioned and flat parameter records as key-value rows
WITH f AS (SELECT path, regexp_replace(path, '/[^/]*$', '') AS owner, regexp_extract(path, '[^/]*$') AS file, string_split(content, chr(10)) AS ls
           FROM run_files WHERE NOT is_dir AND (ends_with(path, '/_calc_inputs.res') OR ends_with(path, '/vars.res'))),
l AS (SELECT path, owner, file, g.i AS line_no, ls[g.i] AS line FROM f, range(1, 100000) g(i) WHERE g.i <= len(ls)),
s AS (SELECT *, file = '_calc_inputs.res' AND regexp_matches(line, '^\S.*:\s*$') AS is_head FROM l),
t AS (SELECT *, CASE WHEN file = '_calc_inputs.res' THEN last_value(CASE WHEN is_head THEN regexp_replace(line, ':\s*$', '') END IGNORE NULLS)
        OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS section FROM s)
SELECT owner, file, CAST(line_no AS BIGINT) AS line_no, section,
  CASE WHEN file = '_calc_inputs.res' THEN trim(split_part(line, ': ', 1)) ELSE split_part(line, chr(9), 1) END AS key,
  CASE WHEN file = '_calc_inputs.res' THEN trim(substr(line, strpos(line, ': ') + 2)) ELSE substr(line, strpos(line, chr(9)) + 1) END AS value
FROM t
WHERE (file = '_calc_inputs.res' AND NOT is_head AND regexp_matches(line, '^\s+\S') AND contains(line, ': '))
   OR (file = 'vars.res' AND NOT starts_with(line, '#') AND contains(line, chr(9)))
