SELECT exchange_id, 'fifty_two_week_high_avg' AS metric, fifty_two_week_high_avg AS value FROM rep_exchange
UNION ALL
SELECT exchange_id, 'fifty_two_week_low_avg', fifty_two_week_low_avg FROM rep_exchange
