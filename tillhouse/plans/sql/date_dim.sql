SELECT * FROM described_date_dim SEMI JOIN calendar_days USING (date)
UNION ALL BY NAME
SELECT date FROM described_date_dim ANTI JOIN calendar_days USING (date)
