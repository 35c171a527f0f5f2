-- needs: anomalies
SELECT * FROM conc_spend
