-- needs: classified
SELECT * FROM classified
