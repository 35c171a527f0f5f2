-- needs: classified
SELECT file_id, line_no, category FROM type_hit
