-- Feed records bound to their file's header, one row per header position.
WITH rec AS (SELECT DISTINCT ON (source, row_no) source, row_no, cells FROM feed_rows WHERE row_no > 0),
hdr AS (SELECT DISTINCT ON (source) source, cells AS header FROM feed_rows WHERE row_no = 0)
SELECT r.source, r.source AS imported_from, r.row_no, CAST(g.i AS INTEGER) AS position,
       h.header[g.i] AS header,
       CASE WHEN g.i <= len(r.cells) THEN r.cells[g.i] END AS value
FROM rec r JOIN hdr h ON h.source = r.source,
     LATERAL (SELECT unnest(range(1, len(h.header) + 1)) AS i) g
