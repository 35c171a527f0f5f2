-- needs: anomalies
SELECT CAST(count(*) FILTER (WHERE severity = 'high') AS BIGINT) AS high_severity,
       CAST(count(*) FILTER (WHERE severity = 'medium') AS BIGINT) AS medium_severity,
       CAST(count(*) FILTER (WHERE severity = 'info') AS BIGINT) AS info_severity FROM anomalies
