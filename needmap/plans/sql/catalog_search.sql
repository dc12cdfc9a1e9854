SELECT * FROM catalog_variables WHERE contains(lower(title), 'poverty')
