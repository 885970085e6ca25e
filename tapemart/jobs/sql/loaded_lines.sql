-- The feed lines of the first upload under each file name.
SELECT * FROM finwire QUALIFY batch_no = min(batch_no) OVER (PARTITION BY file_name)
