-- The scores of the areas in the three regions; a region without areas keeps one empty row.
SELECT region_name, region_no, area, score
FROM (VALUES ('Western', 1), ('Central', 2), ('Eastern', 3)) AS declared(region_name, region_no)
LEFT JOIN (SELECT * FROM area_hierarchy JOIN index_single USING (area)) USING (region_name)
