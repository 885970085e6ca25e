SELECT exchange_id, year(sk_date_id) AS trade_year,
    row_number() OVER (PARTITION BY exchange_id, year(sk_date_id) ORDER BY round(avg(yield), 12) DESC, symbol) AS place,
    symbol, avg(yield) AS mean_yield, count(*) AS bars
FROM fact_market_daily JOIN keyed_securities USING (symbol)
WHERE yield IS NOT NULL AND sk_date_id BETWEEN effective_timestamp AND end_timestamp
GROUP BY exchange_id, year(sk_date_id), symbol
QUALIFY place <= 10
