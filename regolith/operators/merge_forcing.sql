-- temperature, runoff and moisture side by side on time
SELECT scenario, site, time_yr, max(CASE WHEN variable = 'T_temp' THEN value END) AS t_c,
       max(CASE WHEN variable = 'q_temp' THEN value END) AS runoff_mm_month, max(CASE WHEN variable = 'Wet_temp' THEN value END) AS moisture_mm_m
FROM forcing_rows GROUP BY ALL
