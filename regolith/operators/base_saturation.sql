-- exchangeable base cations as percent of CEC
WITH p AS (SELECT run_dir, file_name, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$')
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save') AND NOT starts_with(file_name, 'prof_aq-DIC-'))
SELECT run_dir, time, depth,
  CASE WHEN vals['ca'] IS NULL AND vals['mg'] IS NULL AND vals['k'] IS NULL AND vals['na'] IS NULL THEN NULL
       ELSE coalesce(vals['ca'], 0.0) + coalesce(vals['mg'], 0.0) + coalesce(vals['k'], 0.0) + coalesce(vals['na'], 0.0) END AS base_sat,
  CAST((vals['ca'] IS NOT NULL)::INT + (vals['mg'] IS NOT NULL)::INT + (vals['k'] IS NOT NULL)::INT + (vals['na'] IS NOT NULL)::INT AS INT) AS n_cations
FROM p WHERE family = 'prof_aq(ads%cec)'
