-- needs: anomalies
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS anomalies FROM anomalies
UNION ALL SELECT 'type', anomaly_type, CAST(count(*) AS BIGINT) FROM anomalies GROUP BY anomaly_type
UNION ALL SELECT 'severity', severity, CAST(count(*) AS BIGINT) FROM anomalies GROUP BY severity
UNION ALL SELECT 'department', department, CAST(count(*) AS BIGINT) FROM anomalies GROUP BY department
