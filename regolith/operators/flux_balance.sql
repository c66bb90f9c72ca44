-- how many lines of each flux series balance
WITH l AS (SELECT DISTINCT ON (run_dir, file_name, row_no) run_dir, file_name, row_no, time, terms,
        CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau'))),
e AS (SELECT * EXCLUDE (terms), unnest(map_entries(terms)) AS kv FROM l),
b AS (SELECT run_dir, flx_type, family, species, row_no, time, count(*) - count(kv.value) AS n_missing, max(abs(kv.value)) AS largest,
        abs(sum(CASE WHEN kv.key = 'res' THEN -kv.value ELSE kv.value END)) AS off
      FROM e WHERE NOT contains(kv.key, '#') GROUP BY ALL),
s AS (SELECT *, CASE WHEN n_missing = 0 AND largest > 0 THEN off / largest WHEN n_missing = 0 THEN 0 END AS share FROM b)
SELECT run_dir, flx_type, family, species, count(*) AS n_lines, count(*) FILTER (WHERE share > 1e-6) AS n_off, count(*) FILTER (WHERE n_missing = 1) AS n_single,
       count(*) FILTER (WHERE n_missing > 1) AS n_several, max(share) FILTER (WHERE share > 1e-6) AS worst, arg_max(time, (share, -time)) FILTER (WHERE share > 1e-6) AS worst_time
FROM s GROUP BY ALL
