SELECT * EXCLUDE (release_no, published_at, fetched_at) FROM checked_rows
WHERE table_name <> 'airport_revisions' AND reason IS NOT NULL
