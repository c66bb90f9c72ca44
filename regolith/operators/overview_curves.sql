-- ends and extremes of 47 equal sections of logarithmic time per curve
WITH l AS (SELECT run_dir, CASE WHEN starts_with(file_name, 'int_') THEN 'int_flx' ELSE 'flx' END AS flx_type, regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 2) AS family,
        regexp_extract(file_name, '^(int_)?([^-]+)-(.+)\.txt$', 3) AS species, time, min(row_no) AS row_no, arg_min(terms, row_no) AS terms
    FROM flux_rows WHERE regexp_matches(file_name, '^(int_)?([^-]+)-(.+)\.txt$') AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau'))
        AND time > 0 GROUP BY ALL),
p AS (SELECT run_dir, flx_type, family, species, kv.key AS term, row_no, time, kv.value * CASE WHEN flx_type = 'int_flx' THEN time ELSE 1 END AS value
      FROM (SELECT *, unnest(map_entries(terms)) AS kv FROM l) WHERE kv.value IS NOT NULL),
s AS (SELECT *, ln(min(time) OVER k) AS a, ln(max(time) OVER k) AS b FROM p WINDOW k AS (PARTITION BY run_dir, flx_type, family, species, term)),
c AS (SELECT *, CASE WHEN b > a THEN least(46, floor((ln(time) - a) / (b - a) * 47)) ELSE 0 END AS section FROM s),
r AS (SELECT *, row_number() OVER (k ORDER BY time) AS first, row_number() OVER (k ORDER BY time DESC) AS last,
          row_number() OVER (k ORDER BY value, time) AS low, row_number() OVER (k ORDER BY value DESC, time) AS high
      FROM c WINDOW k AS (PARTITION BY run_dir, flx_type, family, species, term, section))
SELECT run_dir, flx_type, family, species, term, row_no, time, value FROM r WHERE 1 IN (first, last, low, high)
