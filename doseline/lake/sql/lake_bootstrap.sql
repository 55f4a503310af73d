-- uses: lake_inventory
SELECT schema_name, table_name, if(schema_name = 'raw', row_count, 0) AS row_count FROM lake_inventory
