-- Clinical-event rows whose load file is in the manifest (file ids 303000 to 303099).
SELECT * FROM clinical_events WHERE fileid BETWEEN 303000 AND 303099
