-- Slider bound per category: highest price value rounded up to a thousand.
WITH canon AS (SELECT s.* FROM services s
               WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title)),
v AS (SELECT category_id,
             CASE WHEN price IS NULL OR regexp_matches(price, '^\s*$') THEN 0.0
                  WHEN regexp_matches(regexp_replace(price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                      THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pv
      FROM canon)
SELECT category_id,
       CASE WHEN max(pv) IS NOT NULL AND ceil(max(pv) / 1000.0) * 1000.0 > 0
            THEN ceil(max(pv) / 1000.0) * 1000.0 ELSE 1000.0 END AS max_price
FROM v GROUP BY category_id
