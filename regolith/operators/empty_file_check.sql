-- blank files in run directories
SELECT split_part(path, '/', 3) AS run_dir, path FROM run_files
    WHERE NOT is_dir AND starts_with(path, 'runs/') AND len(string_split(path, '/')) > 4
      AND regexp_matches(content, '^[ \t\n\r]*$') AND NOT ends_with(lower(path), '.save')
