-- needs: anomalies
SELECT * FROM conc_txn
