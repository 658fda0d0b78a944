-- Every landing schema file as typed column lists, unusable ones flagged.
WITH ${landing_checked}
SELECT day, table_name, schema_ok, fields FROM schemas
