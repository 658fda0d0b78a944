-- The stored hires, as an Avro round trip must return them.
SELECT * FROM hired_employees
