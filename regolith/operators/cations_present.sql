-- base cations tracked by each run directory
WITH r AS (SELECT run_dir, bool_or(file_name = 'flx_aq-ca.txt') AS ca, bool_or(file_name = 'flx_aq-mg.txt') AS mg,
                  bool_or(file_name = 'flx_aq-k.txt') AS k, bool_or(file_name = 'flx_aq-na.txt') AS na
           FROM flux_rows GROUP BY run_dir)
SELECT run_dir, array_to_string(list_filter([CASE WHEN ca THEN 'ca' END, CASE WHEN mg THEN 'mg' END,
         CASE WHEN k THEN 'k' END, CASE WHEN na THEN 'na' END], lambda x: x IS NOT NULL), '+') AS label,
       CAST(ca AS INT) + CAST(mg AS INT) + CAST(k AS INT) + CAST(na AS INT) AS n_cations
FROM r
