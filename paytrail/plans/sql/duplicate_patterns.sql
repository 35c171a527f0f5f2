-- needs: anomalies
SELECT * FROM dup
