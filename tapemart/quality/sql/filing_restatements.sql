WITH quarters AS (
    SELECT company_id, year, quarter,
        list(
            {'posted': effective_timestamp, 'revenue': revenue, 'earnings': earnings, 'eps': eps}
            ORDER BY effective_timestamp, quarter_start_date, posting_date, revenue, earnings, eps
        ) AS filings
    FROM keyed_filings
    GROUP BY ALL
), figures AS (
    SELECT company_id, year, quarter, filings[1].posted AS first_posted, filings[-1].posted AS restated_at,
        unnest(['revenue', 'earnings', 'eps']) AS figure,
        unnest([filings[1].revenue, filings[1].earnings, filings[1].eps]) AS first_value,
        unnest([filings[-1].revenue, filings[-1].earnings, filings[-1].eps]) AS restated_value
    FROM quarters
)
SELECT * FROM figures WHERE first_value <> restated_value
