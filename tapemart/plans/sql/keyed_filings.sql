-- The filings of known companies, each with the company version during which it was posted.
SELECT filing.*, sk_company_id, is_lowgrade
FROM filing_versions AS filing JOIN keyed_companies AS filer USING (company_id)
WHERE filing.effective_timestamp BETWEEN filer.effective_timestamp AND filer.end_timestamp
