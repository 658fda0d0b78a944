-- Stem and last extension of every uploaded file name.
WITH ${upload_checked}
SELECT upload_id, file_name, stem, extension FROM routed
