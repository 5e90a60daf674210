SELECT 'dim_apartmenttypes' AS table_name, id, description FROM current_apartment_types
UNION ALL
SELECT 'dim_identificationtypes', id, description FROM current_identification_types
