-- chunks of at most 20 runs per batch
WITH p AS (SELECT batch, row_no, row_number() OVER (PARTITION BY batch ORDER BY row_no) AS p, count(*) OVER (PARTITION BY batch) AS n FROM run_manifest)
SELECT batch, row_no, CAST((p - 1) // 20 + 1 AS INT) AS chunk, CAST(ceil(n / 20.0) AS INT) AS n_chunks,
       '_set' || CAST((p - 1) // 20 + 1 AS VARCHAR) || 'of' || CAST(CAST(ceil(n / 20.0) AS INT) AS VARCHAR) AS label FROM p
