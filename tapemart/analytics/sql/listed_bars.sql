-- The final bars that have a security version with a known issuer, with that version's exchange.
SELECT daily_bars.*, exchange_id, shares_outstanding
FROM daily_bars JOIN keyed_securities ON symbol = dm_s_symb AND dm_date BETWEEN effective_timestamp AND end_timestamp
