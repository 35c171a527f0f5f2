-- needs: anomalies
SELECT * FROM high
