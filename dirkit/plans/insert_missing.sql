-- Catalogue business names that no stored provider has exactly.
SELECT DISTINCT business_name, true AS is_imported, 'seed' AS imported_from, false AS verified, '' AS phone
FROM catalog_entries
WHERE business_name IS NOT NULL AND business_name NOT IN (SELECT business_name FROM providers)
