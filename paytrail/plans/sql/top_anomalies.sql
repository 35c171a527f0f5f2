-- needs: anomalies
SELECT CAST(row_number() OVER (ORDER BY amount DESC, anomaly_type, severity, department, supplier, details) AS INTEGER) AS rank,
       anomaly_type, severity, department, supplier, amount, details
FROM anomalies ORDER BY amount DESC, anomaly_type, severity, department, supplier, details LIMIT 5
