-- needs: none
SELECT path, arg_max(file_id, (published_at, file_id)) AS file_id,
       max(published_at) AS published_at, CAST(count(*) AS BIGINT) AS versions,
       list_sort(list_filter(list(file_id), lambda x: x <> arg_max(file_id, (published_at, file_id)))) AS superseded_ids
FROM spend_files GROUP BY path
