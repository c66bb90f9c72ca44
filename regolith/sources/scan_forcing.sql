-- forcing rows with normalised labels
SELECT scenario, site, variable,
       regexp_replace(regexp_replace(regexp_extract(header, '^# time\(yr\)(?:\t| / )(.*)$', 1), '[^A-Za-z0-9_]+', '_', 'g'), '_+$', '') AS label,
       step, time_yr, value
FROM forcing_rows WHERE regexp_matches(header, '^# time\(yr\)(?:\t| / )(.*)$')
