-- SHA-256 of each local patient id: alone, with tenant and feed, and salted.
SELECT DISTINCT groupid, client_ds_id, sha256(pat_id) AS id_hash,
  sha256(groupid || '|' || CAST(client_ds_id AS VARCHAR) || '|' || pat_id) AS key_hash,
  sha256('k3y-2027' || pat_id) AS salted_hash
FROM person_versions
