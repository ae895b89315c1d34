-- One row per distinct seq of the operation log.
SELECT DISTINCT ON (seq) seq, ts, received_at, replica, op, key, value FROM kv_ops_log
