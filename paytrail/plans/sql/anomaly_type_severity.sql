-- needs: anomalies
SELECT anomaly_type, severity, CAST(count(*) AS BIGINT) AS anomalies
FROM anomalies GROUP BY ALL ORDER BY anomalies DESC, anomaly_type, severity
