-- profile values on common layers of 0.05 m, weighted by overlap
WITH p AS (SELECT run_dir, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$') AND depth > 0
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save', 'bsd', 'prof_gas') AND NOT starts_with(file_name, 'prof_aq-DIC-')),
d AS (SELECT *, coalesce((lag(depth) OVER w + depth) / 2, 0.0) AS top, (lead(depth) OVER w + depth) / 2 AS border
      FROM (SELECT DISTINCT run_dir, family, depth FROM p) WINDOW w AS (PARTITION BY run_dir, family ORDER BY depth)),
b AS (SELECT run_dir, family, depth, top, coalesce(border, 2 * depth - top) AS bottom FROM d),
f AS (SELECT run_dir, family, snapshot, depth, arg_min(vals, row_no) AS vals FROM p GROUP BY run_dir, family, snapshot, depth),
v AS (SELECT run_dir, family, snapshot, depth, kv.key AS variable, kv.value AS value
      FROM (SELECT *, unnest(map_entries(vals)) AS kv FROM f) WHERE kv.value IS NOT NULL),
o AS (SELECT b.*, CAST(i AS INT) AS layer, least(bottom, i * 0.05::DOUBLE) - greatest(top, (i - 1) * 0.05::DOUBLE) AS overlap
      FROM b, range(1, 2001) r(i) WHERE least(bottom, i * 0.05::DOUBLE) - greatest(top, (i - 1) * 0.05::DOUBLE) >= 1e-6),
s AS (SELECT run_dir, family, snapshot, variable, layer, sum(overlap) AS covered_m, sum(value * overlap) AS amount
      FROM v JOIN o USING (run_dir, family, depth) GROUP BY ALL)
SELECT s.*, time, amount / covered_m AS mean, sum(amount) OVER w / sum(covered_m) OVER w AS core_mean
FROM s JOIN (SELECT run_dir, family, snapshot, min(time) AS time FROM p GROUP BY ALL) USING (run_dir, family, snapshot)
WINDOW w AS (PARTITION BY run_dir, family, snapshot, variable ORDER BY layer)
