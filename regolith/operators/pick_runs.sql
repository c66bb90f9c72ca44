-- manifest rows at positions 1, 2 and 5 of each batch
SELECT batch, CAST(p AS INT) AS position, row_no, newrun_id
FROM (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY row_no) AS p FROM run_manifest) WHERE p IN (1, 2, 5)
