WITH files AS (
    SELECT segment_id, source, hex(content) AS bytes, octet_length(content) AS byte_count
    FROM log_segments
    WHERE byte_count > 0
)
SELECT files.segment_id, source, holder.segment_id AS kept_id,
    if(holder.bytes = files.bytes, 'copy', 'prefix') AS relation, files.byte_count
FROM files JOIN files AS holder USING (source)
WHERE holder.bytes ^@ files.bytes
QUALIFY row_number() OVER (PARTITION BY files.segment_id ORDER BY holder.byte_count DESC, kept_id) = 1
    AND kept_id <> files.segment_id
