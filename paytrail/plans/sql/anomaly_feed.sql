-- needs: anomalies
SELECT * FROM anomalies
