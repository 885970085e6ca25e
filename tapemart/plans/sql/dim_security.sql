SELECT * REPLACE (strftime(end_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS end_timestamp) FROM keyed_securities
