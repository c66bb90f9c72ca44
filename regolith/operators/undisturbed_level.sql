-- the cut into two levels with the least squared deviations, each cut judged from the spread of both parts
WITH l AS (SELECT run_dir, time, arg_min(terms, row_no) AS terms FROM flux_rows
    WHERE file_name = 'flx_gas-pco2.txt' AND (ends_with(run_dir, '_lab') OR ends_with(run_dir, '_field') OR contains(run_dir, '_lab_tau') OR contains(run_dir, '_field_tau'))
    GROUP BY run_dir, time),
p AS (SELECT run_dir, time, unnest(['dif', 'adv']) AS term, unnest([terms['dif'], terms['adv']]) AS value FROM l),
v AS (SELECT *, row_number() OVER w AS i, count(*) OVER k AS n, min(value) OVER k < max(value) OVER k AS varies, avg(value) OVER k AS mean
      FROM p WHERE value IS NOT NULL WINDOW k AS (PARTITION BY run_dir, term), w AS (PARTITION BY run_dir, term ORDER BY time)),
c AS (SELECT *, avg(value) OVER a AS level_before, avg(value) OVER b AS level_after, (i - 1) * var_pop(value) OVER a + (n - i + 1) * var_pop(value) OVER b AS dev
      FROM v WHERE varies WINDOW a AS (PARTITION BY run_dir, term ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                 b AS (PARTITION BY run_dir, term ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
t AS (SELECT *, min(dev) OVER (PARTITION BY run_dir, term) AS least_dev FROM c WHERE i > 1)
SELECT run_dir, term, min(i) - 1 AS n_before, arg_min(level_before, i) AS level_before, arg_min(level_after, i) AS level_after, arg_min(time, i) AS shift_time
FROM t WHERE dev <= least_dev * (1 + 1e-9) GROUP BY run_dir, term
UNION ALL
SELECT run_dir, term, any_value(n), any_value(mean), NULL, NULL FROM v WHERE NOT varies GROUP BY run_dir, term
