-- product and unit of each profile family and variable
WITH p AS (SELECT run_dir, file_name, row_no, depth, time, vals, regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) AS family,
        CAST(regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 2) AS INT) AS snapshot
    FROM profile_rows WHERE regexp_matches(file_name, '^(.+)-([0-9]{3})\.txt$')
      AND regexp_extract(file_name, '^(.+)-([0-9]{3})\.txt$', 1) NOT IN ('restart', 'save') AND NOT starts_with(file_name, 'prof_aq-DIC-')),
fv AS (SELECT DISTINCT family, unnest(map_keys(vals)) AS variable FROM p)
SELECT family, variable,
  CASE family WHEN 'prof_aq' THEN 'aqueous' WHEN 'prof_aq(ads%cec)' THEN 'adsorbed_percCEC' WHEN 'prof_sld' THEN 'solid'
    WHEN 'prof_sld(wt%)' THEN 'solid_weightPercent' WHEN 'prof_gas' THEN 'gas' WHEN 'bsd' THEN 'bulksoil' END AS product,
  CASE family WHEN 'prof_aq' THEN 'mol/L' WHEN 'prof_aq(ads%cec)' THEN '%cec' WHEN 'prof_sld' THEN 'mol/m3'
    WHEN 'prof_sld(wt%)' THEN 'wt%' WHEN 'prof_gas' THEN 'atm'
    WHEN 'bsd' THEN CASE WHEN regexp_matches(variable, '\[[^\]]*\]') THEN regexp_extract(variable, '\[([^\]]*)\]', 1) ELSE 'NA' END END AS units
FROM fv
