-- audit of downloaded files against the expected list
SELECT d.filename,
  CASE WHEN f.path IS NULL THEN 'missing' WHEN octet_length(encode(coalesce(f.content, ''))) <> d.bytes THEN 'wrong_size'
       WHEN trim(d.md5_checksum) = '' THEN 'no_checksum' WHEN md5(coalesce(f.content, '')) <> lower(trim(d.md5_checksum)) THEN 'bad_checksum'
       ELSE 'valid' END AS status
FROM download_list d LEFT JOIN (SELECT * FROM run_files WHERE NOT is_dir) f ON f.path = 'downloads/' || d.filename
