-- Row count of every canonical entity the collection build writes.
SELECT 'build_patient' AS entity, count(*) AS row_count FROM (
-- Canonical patient rows: test patients dropped, each field from the newest version holding it
-- (versions ordered by update time, NULLs last, then file id; ties resolve to the largest value).
WITH v AS (
  SELECT *,
    (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid) AS o,
    CASE WHEN CAST(birth_dt_tm AS DATE) <> DATE '1900-01-01' AND CAST(birth_dt_tm AS DATE) >= DATE '1860-01-01'
              AND CAST(birth_dt_tm AS DATE) <= DATE '2024-12-31' THEN CAST(birth_dt_tm AS DATE) END AS dob
  FROM person_versions
), agg AS (
  SELECT groupid, client_ds_id, pat_id,
    max(CASE WHEN starts_with(lower(trim(name_last)), 'zz')
               OR (lower(trim(name_first)) = 'test' AND lower(trim(name_last)) = 'patient')
               OR upper(trim(test_yn)) = 'Y' THEN 1 ELSE 0 END) AS is_test,
    arg_max(dob, (o, dob)) FILTER (WHERE dob IS NOT NULL) AS dateofbirth,
    arg_max(CAST(deceased_dt_tm AS DATE), (o, CAST(deceased_dt_tm AS DATE))) FILTER (WHERE deceased_dt_tm IS NOT NULL) AS dateofdeath,
    arg_max(trim(pat_mrn_id), (o, trim(pat_mrn_id))) FILTER (WHERE pat_mrn_id IS NOT NULL) AS medicalrecordnumber,
    arg_max(active_ind, (o, active_ind)) AS active_ind
  FROM v GROUP BY ALL
)
SELECT groupid, client_ds_id, pat_id AS patientid, dateofbirth, dateofdeath, medicalrecordnumber,
  CASE WHEN active_ind = 0 THEN 'Y' ELSE 'N' END AS inactive_flag
FROM agg WHERE is_test = 0
)
UNION ALL
SELECT 'build_patient_detail' AS entity, count(*) AS row_count FROM (
-- Each distinct demographic value per patient with the latest time it was recorded.
WITH long AS (
  SELECT groupid, client_ds_id, pat_id, 'GENDER' AS t, upper(trim(sex_cd)) AS v, updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'RACE', upper(trim(race_cd)), updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'ETHNICITY', upper(trim(ethnic_cd)), updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'LANGUAGE', upper(trim(language_cd)), updt_dt_tm FROM person_versions
  UNION ALL SELECT groupid, client_ds_id, pat_id, 'MARITAL', upper(trim(marital_cd)), updt_dt_tm FROM person_versions
)
SELECT groupid, client_ds_id, pat_id AS patientid, t AS patientdetailtype, v AS localvalue, max(updt_dt_tm) AS patdetail_timestamp
FROM long WHERE v IS NOT NULL AND v <> ''
GROUP BY ALL
)
UNION ALL
SELECT 'build_patient_identifier' AS entity, count(*) AS row_count FROM (
-- Typed identifiers from the newest version holding a valid value.
WITH ids AS (
  SELECT groupid, client_ds_id, pat_id, updt_dt_tm, fileid, 'SSN' AS idtype,
    CASE WHEN regexp_full_match(trim(ssn), '[0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN replace(trim(ssn), '-', '') END AS d
  FROM person_versions
  UNION ALL
  SELECT groupid, client_ds_id, pat_id, updt_dt_tm, fileid, 'MRN', CASE WHEN trim(pat_mrn_id) <> '' THEN trim(pat_mrn_id) END
  FROM person_versions
), valid AS (
  SELECT * FROM ids WHERE d IS NOT NULL AND (idtype = 'MRN' OR (
    substr(d, 1, 3) NOT IN ('000', '666') AND substr(d, 1, 1) <> '9' AND substr(d, 4, 2) <> '00' AND substr(d, 6, 4) <> '0000'
    AND d NOT IN ('000000000','111111111','222222222','333333333','444444444','555555555','666666666','777777777','888888888','999999999')))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY groupid, client_ds_id, pat_id, idtype ORDER BY updt_dt_tm DESC NULLS LAST, fileid DESC, d DESC) AS rn FROM valid
)
SELECT groupid, client_ds_id, pat_id AS patientid, idtype, d AS idvalue FROM ranked WHERE rn = 1
)
UNION ALL
SELECT 'build_patient_address' AS entity, count(*) AS row_count FROM (
-- Newest version with a valid ZIP and another address part.
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY updt_dt_tm DESC NULLS LAST, fileid DESC,
    trim(add_line_1) DESC NULLS LAST, trim(city) DESC NULLS LAST, upper(trim(state)) DESC NULLS LAST, trim(zip) DESC NULLS LAST) AS rn
  FROM person_versions
  WHERE regexp_full_match(trim(zip), '[0-9]{5}|[0-9]{9}|[0-9]{5}-[0-9]{4}')
    AND (coalesce(trim(add_line_1), '') <> '' OR coalesce(trim(city), '') <> '' OR coalesce(trim(state), '') <> '')
)
SELECT groupid, client_ds_id, pat_id AS patientid, updt_dt_tm AS address_date, trim(add_line_1) AS address_line1,
  trim(city) AS city, upper(trim(state)) AS state, substr(trim(zip), 1, 5) AS zipcode
FROM q WHERE rn = 1
)
UNION ALL
SELECT 'build_patient_contact' AS entity, count(*) AS row_count FROM (
-- Latest well-formed home phone and email per patient.
WITH c AS (
  SELECT groupid, client_ds_id, pat_id, updt_dt_tm, fileid,
    CASE WHEN regexp_full_match(trim(home_ph_area), '[0-9]{1,3}') AND regexp_full_match(trim(home_ph_exch), '[0-9]{1,3}')
              AND regexp_full_match(trim(home_ph_num), '[0-9]{1,4}')
         THEN lpad(trim(home_ph_area), 3, '0') || '-' || lpad(trim(home_ph_exch), 3, '0') || '-' || lpad(trim(home_ph_num), 4, '0') END AS phone,
    CASE WHEN contains(trim(email), '@') THEN trim(email) END AS mail
  FROM person_versions
), p AS (
  SELECT groupid, client_ds_id, pat_id,
    arg_max(phone, (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid, phone)) FILTER (WHERE phone IS NOT NULL) AS homephone,
    arg_max(mail, (updt_dt_tm IS NOT NULL, coalesce(updt_dt_tm, TIMESTAMP '0001-01-01'), fileid, mail)) FILTER (WHERE mail IS NOT NULL) AS personalemail
  FROM c GROUP BY ALL
)
SELECT groupid, client_ds_id, pat_id AS patientid, homephone, personalemail FROM p
WHERE homephone IS NOT NULL OR personalemail IS NOT NULL
)
UNION ALL
SELECT 'build_clinical_encounter' AS entity, count(*) AS row_count FROM (
-- Current visit versions filtered by tenant status and type rules, sentinel dates cleaned.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), r AS (
  SELECT groupid, client_ds_id, column_name, trim(column_value) AS v FROM rule_lists WHERE upper(entity) = 'CLINICALENCOUNTER'
), kept AS (
  SELECT c.* FROM cur c
  WHERE trim(c.appt_status_c) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'APPT_STATUS_C' AND r.v = trim(c.appt_status_c))
    AND (NOT EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE')
         OR EXISTS (SELECT 1 FROM r WHERE r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND r.column_name = 'ENC_TYPE_C_INCLUDE' AND r.v = trim(c.enc_type_c)))
), d AS (
  SELECT *, CASE WHEN CAST(hosp_admsn_time AS DATE) <> DATE '1900-01-01' THEN hosp_admsn_time END AS adm FROM kept
)
SELECT groupid, client_ds_id, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, pat_id AS patientid, trim(department_id) AS facilityid,
  adm AS admittime, checkin_time AS arrivaltime,
  CASE WHEN CAST(hosp_disch_time AS DATE) = DATE '2100-12-31' OR strftime(hosp_disch_time, '%H:%M:%S.%f') = '23:59:00.000000'
            OR hosp_disch_time < adm THEN NULL ELSE hosp_disch_time END AS dischargetime,
  trim(adt_pat_class_c) AS localpatienttype, trim(disch_disp_c) AS localdischargedisposition, trim(drg_code) AS localdrg,
  trim(enc_type_c) AS localencountertype, trim(fin_class_c) AS localfinancialclass
FROM d
)
UNION ALL
SELECT 'build_appointment' AS entity, count(*) AS row_count FROM (
-- Appointments whose current version is completed (the status filter follows the version choice).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
)
SELECT groupid, client_ds_id, CAST(pat_enc_csn_id AS VARCHAR) AS appointmentid, pat_id AS patientid,
  coalesce(checkin_time, CAST(contact_date AS TIMESTAMP)) AS appointmentdate, department_id AS locationid, trim(visit_prov_id) AS providerid
FROM cur c
WHERE EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'APPOINTMENT' AND r.column_name = 'APPT_STATUS_C_INCLUDE'
              AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.appt_status_c))
)
UNION ALL
SELECT 'build_appointment_excluded' AS entity, count(*) AS row_count FROM (
-- Appointments whose current version is not completed, with that version's status.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
)
SELECT groupid, client_ds_id, CAST(pat_enc_csn_id AS VARCHAR) AS appointmentid, pat_id AS patientid,
  coalesce(checkin_time, CAST(contact_date AS TIMESTAMP)) AS appointmentdate, department_id AS locationid, trim(visit_prov_id) AS providerid,
  trim(appt_status_c) AS appt_status
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'APPOINTMENT' AND r.column_name = 'APPT_STATUS_C_INCLUDE'
              AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.appt_status_c))
)
UNION ALL
SELECT 'build_facility' AS entity, count(*) AS row_count FROM (
-- One row per tenant and department seen on any visit version.
SELECT groupid, trim(department_id) AS facilityid, min(contact_date) AS first_seen, max(contact_date) AS last_seen,
  count(DISTINCT pat_enc_csn_id) AS encounter_count
FROM visit_versions WHERE trim(department_id) IS NOT NULL AND trim(department_id) <> ''
GROUP BY ALL
)
UNION ALL
SELECT 'build_diagnosis' AS entity, count(*) AS row_count FROM (
-- Diagnoses with codes resolved from local ids by date and dual ICD-9/ICD-10 coding settled per tenant.
WITH kept AS (
  SELECT d.*, CASE WHEN upper(trim(dx_code)) <> '' THEN upper(trim(dx_code)) END AS given, CAST(dx_date AS DATE) AS day
  FROM dx_events d
  WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'DIAGNOSIS' AND r.column_name = 'DX_SOURCE_EXCLUDE'
                    AND r.groupid = d.groupid AND r.client_ds_id = d.client_ds_id AND trim(r.column_value) = trim(d.dx_source))
    AND (upper(trim(dx_status)) IS NULL OR upper(trim(dx_status)) <> 'DELETED')
), hist AS (
  SELECT k.dx_id, k.day, min({'mapped_value': h.mapped_value, 'description': h.description}) AS m
  FROM (SELECT DISTINCT dx_id, day FROM kept WHERE given IS NULL AND dx_id IS NOT NULL) k
  JOIN concept_map h ON h.code_set = 'EDG_HISTORY' AND h.mapped_value IS NOT NULL AND h.local_code = k.dx_id
   AND (h.eff_start IS NULL OR k.day >= h.eff_start) AND (h.eff_end IS NULL OR k.day <= h.eff_end)
  GROUP BY ALL
), cur AS (
  SELECT local_code AS dx_id, min({'mapped_value': mapped_value, 'description': description}) AS m FROM concept_map WHERE code_set = 'EDG_CURRENT' AND mapped_value IS NOT NULL GROUP BY 1
), res AS (
  SELECT k.*, coalesce(k.given, coalesce(h.m, c.m).mapped_value) AS code,
    CASE WHEN k.given IS NOT NULL THEN
           CASE WHEN upper(trim(k.code_type)) = 'ICD-10-CM' THEN 'ICD10' ELSE upper(trim(k.code_type)) END
         ELSE upper(coalesce(h.m, c.m).description) END AS codetype
  FROM kept k LEFT JOIN hist h ON h.dx_id = k.dx_id AND h.day = k.day LEFT JOIN cur c ON c.dx_id = k.dx_id
), rule AS (
  SELECT groupid, client_ds_id, max(trim(column_value)) AS dual FROM rule_lists
  WHERE upper(entity) = 'DIAGNOSIS' AND column_name = 'DUAL_CODE_RULE' GROUP BY ALL
), flagged AS (
  SELECT r.*, u.dual,
    max(CASE WHEN codetype = 'ICD9' THEN 1 ELSE 0 END) OVER (PARTITION BY r.groupid, r.client_ds_id, pat_enc_csn_id, line) AS has9,
    max(CASE WHEN codetype = 'ICD10' THEN 1 ELSE 0 END) OVER (PARTITION BY r.groupid, r.client_ds_id, pat_enc_csn_id, line) AS has10
  FROM res r LEFT JOIN rule u ON u.groupid = r.groupid AND u.client_ds_id = r.client_ds_id
  WHERE code IS NOT NULL AND code <> ''
)
SELECT DISTINCT groupid, client_ds_id, pat_id AS patientid, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, dx_date AS dx_timestamp,
  code AS localdiagnosis, codetype, CASE WHEN upper(trim(primary_yn)) = 'Y' THEN 1 ELSE 0 END AS primarydiagnosis, dx_source AS sourceid
FROM flagged
WHERE NOT coalesce(upper(coalesce(dual, '')) = 'Y' AND has9 = 1 AND has10 = 1
           AND ((codetype = 'ICD10' AND coalesce(dx_date < TIMESTAMP '2015-10-01', false))
             OR (codetype = 'ICD9' AND NOT coalesce(dx_date < TIMESTAMP '2015-10-01', false))), false)
)
UNION ALL
SELECT 'build_claim' AS entity, count(*) AS row_count FROM (
-- Charge lines net of reversals, summed per service line onto the last-posted transaction.
WITH tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tx_id) AS k FROM charge_lines) WHERE k = 1),
rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM tx WHERE orig_rev_tx_id IS NOT NULL),
kept AS (
  SELECT t.*, upper(trim(proc_code)) AS cpt FROM tx t
  WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev)
    AND EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'CLAIM' AND r.column_name = 'TX_TYPE_C_INCLUDE'
                AND r.groupid = t.groupid AND r.client_ds_id = t.client_ds_id AND trim(r.column_value) = trim(t.tx_type_c))
), lines AS (
  SELECT groupid, client_ds_id, hsp_account_id, pat_id, cpt, service_date,
    sum(quantity) AS quantity, sum(tx_amount) AS localchargeamount, sum(cost) AS localcost,
    arg_max(tx_id, (post_date, tx_id)) AS last_tx,
    arg_max(pat_enc_csn_id, (post_date, tx_id)) AS last_csn,
    arg_max(modifiers, (post_date, tx_id)) AS last_mods
  FROM kept GROUP BY groupid, client_ds_id, hsp_account_id, pat_id, cpt, service_date
), m AS (
  SELECT *, list_filter(list_transform(string_split(last_mods, ','), lambda x: trim(x)), lambda x: x <> '') AS mods FROM lines
)
SELECT groupid, client_ds_id, CAST(last_tx AS VARCHAR) AS claimid, pat_id AS patientid, CAST(last_csn AS VARCHAR) AS encounterid,
  service_date AS servicedate, cpt AS localcpt, mods[1] AS localcptmod1, mods[2] AS localcptmod2, mods[3] AS localcptmod3, mods[4] AS localcptmod4,
  CAST(quantity AS DECIMAL(38,2)) AS quantity, CAST(localchargeamount AS DECIMAL(38,2)) AS localchargeamount, CAST(localcost AS DECIMAL(38,2)) AS localcost
FROM m
)
UNION ALL
SELECT 'build_procedure' AS entity, count(*) AS row_count FROM (
-- Distinct billed procedures from charge lines that were not reversed.
WITH rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL)
SELECT DISTINCT groupid, client_ds_id, pat_id AS patientid, CAST(pat_enc_csn_id AS VARCHAR) AS encounterid, service_date AS proceduredate,
  upper(trim(proc_code)) AS localcode, upper(trim(code_type)) AS localcodetype
FROM charge_lines
WHERE orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev) AND upper(trim(proc_code)) <> ''
)
UNION ALL
SELECT 'build_labresult' AS entity, count(*) AS row_count FROM (
-- Current version of each lab result, voided results removed, read for value, comparator, unit and class.
WITH lab AS (
  SELECT c.*, 
  CASE WHEN trim(c.result_val) IS NULL THEN NULL
       WHEN regexp_full_match(trim(c.result_val), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN
         CASE WHEN length(regexp_replace(trim(c.result_val), '^[+-]?0*', '')) <= 25 THEN TRY_CAST(trim(c.result_val) AS DECIMAL(38,10)) END
       ELSE (
         SELECT CASE WHEN NOT p.void AND NOT p.range_or_date AND p.num <> '' AND NOT p.blocked
                          AND length(regexp_replace(p.num, '^[+-]?0*', '')) <= 25 THEN TRY_CAST(p.num AS DECIMAL(38,10)) END
         FROM (
           SELECT q.void,
             regexp_matches(q.t, '[0-9]\s*-\s*[0-9.]') OR regexp_matches(q.t, '[0-9]{1,4}\s*[/-]\s*[0-9]{1,2}\s*[/-]\s*[0-9]{1,4}')
               OR regexp_matches(q.t, '[0-9]+/[0-9]+/[0-9]+') AS range_or_date,
             regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 2) AS num,
             regexp_full_match(regexp_extract(regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 1), '([a-z]+)\.?\s*$', 1),
                               'jan|feb|mar|apr|may|jun|jul|aug|sep|sept|oct|nov|dec|january|february|march|april|june|july|august|september|october|november|december|at|day')
             OR regexp_full_match(regexp_extract(regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 3), '^\s*([a-z]+)', 1),
                               'jan|feb|mar|apr|may|jun|jul|aug|sep|sept|oct|nov|dec|january|february|march|april|june|july|august|september|october|november|december')
             OR regexp_matches(regexp_extract(q.t, '^(.*?)(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))(.*)$', 3), '^\s*[0-9]{4}([^0-9]|$)') AS blocked
           FROM (
             SELECT regexp_matches(lower(trim(c.result_val)), 'cancel|not done') AS void,
               CASE WHEN regexp_matches(trim(c.result_val), '[0-9]') THEN
                 regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                   lower(trim(c.result_val)), '(call|reference range).*$', ''),
                   '([0-9]),([0-9])', '\1\2', 'g'),
                   '10\*[0-9]+/[a-zµ]+', ' ', 'g'),
                   '[0-9]+\++', ' ', 'g'),
                   '[<>=≤≥]', ' ', 'g')
               ELSE '' END AS t
           ) q
         ) p)
  END AS inferred FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                   FROM clinical_events WHERE event_class = 'LAB') WHERE rn = 1
  ) c
  WHERE NOT EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'LABRESULT' AND r.column_name = 'RESULT_STATUS_EXCLUDE'
                    AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.result_status))
    AND (c.result_status IS NULL OR trim(c.result_status) <> 'Canceled')
)
SELECT event_id AS labresultid, groupid, client_ds_id, person_id AS patientid, encntr_id AS encounterid, event_cd AS localcode,
  event_end_dt_tm AS datecollected, trim(result_val) AS localresult, trim(result_units) AS localunits,
  CASE WHEN normal_low IS NOT NULL AND normal_high IS NOT NULL THEN normal_low || '-' || normal_high END AS normalrange,
  result_status AS resultstatus,
  CASE WHEN regexp_full_match(trim(result_val), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND length(regexp_replace(trim(result_val), '^[+-]?0*', '')) <= 25
       THEN TRY_CAST(trim(result_val) AS DECIMAL(38,10)) END AS localresult_numeric,
  inferred AS localresult_inferred,
  CASE regexp_extract(lower(trim(result_val)), '(less than or equal|greater than|less than|<=|>=|≤|≥|less|greater|<|>)', 1)
    WHEN 'less than or equal' THEN '<=' WHEN 'greater than' THEN '>' WHEN 'less than' THEN '<' WHEN '<=' THEN '<=' WHEN '>=' THEN '>='
    WHEN '≤' THEN '<=' WHEN '≥' THEN '>=' WHEN 'less' THEN '<' WHEN 'greater' THEN '>' WHEN '<' THEN '<' WHEN '>' THEN '>' END AS relativeindicator,
  coalesce(regexp_extract(lower(trim(result_val)), '(mg/dl|mmol/l|g/dl|u/l|meq/l|ng/ml|umol/l|µmol/l|mg/l|10\*3/ul|%)', 1), '') AS localunits_inferred,
  CASE WHEN lower(trim(result_val)) IS NULL OR lower(trim(result_val)) = '' THEN 'MISSING'
       WHEN contains(lower(trim(result_val)), 'neg') OR contains(lower(trim(result_val)), 'not detected') THEN 'NEGATIVE'
       WHEN contains(lower(trim(result_val)), 'pos') OR contains(lower(trim(result_val)), 'detected') THEN 'POSITIVE'
       WHEN contains(lower(trim(result_val)), 'moderate') THEN 'MODERATE'
       WHEN contains(lower(trim(result_val)), 'normal') THEN 'NORMAL' END AS resulttype
FROM lab
)
UNION ALL
SELECT 'build_observation' AS entity, count(*) AS row_count FROM (
-- Vital signs from current versions, typed by the tenant's observation map; unmapped codes left out.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updt_dt_tm DESC, fileid DESC) AS rn
                 FROM clinical_events WHERE event_class = 'VITAL') WHERE rn = 1 AND trim(result_status) NOT IN ('In Error', 'Canceled')
), obs AS (SELECT groupid, local_code, min({'cui': cui, 'unit': mapped_value}) AS o FROM concept_map WHERE code_set = 'OBS' AND groupid IS NOT NULL GROUP BY ALL)
SELECT c.event_id AS observationid, c.groupid, c.client_ds_id, c.person_id AS patientid, c.encntr_id AS encounterid, c.event_end_dt_tm AS obsdate,
  c.event_cd AS localcode, o.o.cui AS obstype, trim(c.result_val) AS localresult, trim(c.result_units) AS local_obs_unit, o.o.unit AS std_obs_unit
FROM cur c JOIN obs o ON o.groupid = c.groupid AND o.local_code = c.event_cd
WHERE trim(c.result_val) <> ''
)
UNION ALL
SELECT 'build_provider_patient_relation' AS entity, count(*) AS row_count FROM (
-- Primary-care spans: runs of one provider collapsed, provider -1 closing a relationship.
WITH rows AS (
  SELECT DISTINCT c.* FROM pcp_changes c
  WHERE NOT coalesce(upper(trim(deleted_yn)) = 'Y', false) AND eff_date IS NOT NULL AND pcp_prov_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM rule_lists r WHERE upper(r.entity) = 'PROVIDERPATIENTRELATION' AND r.column_name = 'PCP_TYPE_C_INCLUDE'
                AND r.groupid = c.groupid AND r.client_ds_id = c.client_ds_id AND trim(r.column_value) = trim(c.pcp_type_c))
), o AS (
  SELECT *, lag(pcp_prov_id) OVER w AS prev FROM rows
  WINDOW w AS (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date, update_date, fileid, pcp_prov_id)
), starts AS (
  SELECT *, lead(eff_date) OVER (PARTITION BY groupid, client_ds_id, pat_id ORDER BY eff_date, update_date, fileid, pcp_prov_id) AS nxt
  FROM o WHERE prev IS NULL OR prev <> pcp_prov_id
)
SELECT groupid, client_ds_id, pat_id AS patientid, pcp_prov_id AS providerid, eff_date AS startdate,
  CASE WHEN nxt IS NULL THEN NULL WHEN nxt = eff_date THEN nxt ELSE CAST(nxt - INTERVAL 1 DAY AS DATE) END AS enddate,
  pcp_type_c AS localrelshipcode
FROM starts WHERE pcp_prov_id <> '-1'
)
UNION ALL
SELECT 'build_rx_orders' AS entity, count(*) AS row_count FROM (
-- Current version of each medication order; orders ever in an excluded status dropped.
WITH excl AS (
  SELECT DISTINCT m.order_med_id FROM med_orders m JOIN rule_lists r
    ON upper(r.entity) = 'RXORDER' AND r.column_name = 'ORDER_STATUS_C_EXCLUDE' AND r.groupid = m.groupid
   AND r.client_ds_id = m.client_ds_id AND trim(r.column_value) = trim(m.order_status_c)
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), s AS (SELECT *, coalesce(discon_time, end_date) AS stop FROM cur WHERE order_med_id NOT IN (SELECT order_med_id FROM excl))
SELECT order_med_id AS rxid, groupid, client_ds_id, pat_id AS patientid, pat_enc_csn_id AS encounterid, medication_id AS localmedcode,
  trim(med_name) AS localdescription, trim(ndc_code) AS localndc, ordering_date AS issuedate, start_date AS startdate,
  CASE WHEN CAST(stop AS DATE) = DATE '2100-12-31' OR stop < start_date THEN NULL ELSE stop END AS stopdate,
  trim(dose) AS localdose, upper(trim(route)) AS localroute, trim(order_status_c) AS orderstatus
FROM s
)
UNION ALL
SELECT 'build_encounter_provider' AS entity, count(*) AS row_count FROM (
-- Visit providers of current encounter versions and billing providers of unreversed charges.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pat_enc_csn_id ORDER BY update_date DESC, fileid DESC) AS rn FROM visit_versions) WHERE rn = 1
), rev AS (SELECT DISTINCT orig_rev_tx_id AS tx_id FROM charge_lines WHERE orig_rev_tx_id IS NOT NULL),
rows AS (
  SELECT groupid, client_ds_id, pat_enc_csn_id, pat_id, trim(visit_prov_id) AS providerid, 'VISIT' AS providerrole FROM cur
  UNION ALL
  SELECT groupid, client_ds_id, pat_enc_csn_id, pat_id, trim(billing_prov_id), 'BILLING' FROM charge_lines
  WHERE pat_enc_csn_id IS NOT NULL AND orig_rev_tx_id IS NULL AND tx_id NOT IN (SELECT tx_id FROM rev)
), g AS (
  SELECT groupid, client_ds_id, pat_enc_csn_id, providerid, providerrole, min(pat_id) AS patientid
  FROM rows WHERE providerid IS NOT NULL AND providerid <> '' GROUP BY ALL
)
SELECT g.groupid, g.client_ds_id, g.pat_enc_csn_id AS encounterid, g.patientid, g.providerid, g.providerrole,
  least(c.checkin_time, c.hosp_admsn_time, CAST(c.contact_date AS TIMESTAMP)) AS encountertime
FROM g LEFT JOIN cur c ON c.pat_enc_csn_id = g.pat_enc_csn_id
)
UNION ALL
SELECT 'build_medmapsource' AS entity, count(*) AS row_count FROM (
-- Per tenant local drug code, current orders with and without a usable NDC.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY update_date DESC, fileid DESC) AS rn FROM med_orders) WHERE rn = 1
), n AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(ndc_code, '-', '')), '[0-9]{10,11}') AND NOT regexp_full_match(trim(replace(ndc_code, '-', '')), '0+')
                 THEN trim(replace(ndc_code, '-', '')) END AS ndc FROM cur
)
SELECT groupid, client_ds_id, medication_id AS localmedcode, count(ndc) AS orders_with_ndc, count(*) FILTER (WHERE ndc IS NULL) AS orders_without_ndc,
  count(*) AS total, count(DISTINCT ndc) AS distinct_ndcs
FROM n GROUP BY ALL
)
